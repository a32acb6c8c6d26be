SELECT occurred_on, boro, reason, vendor, delay_min FROM incidents
