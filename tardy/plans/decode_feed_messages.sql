SELECT message_id, topic, occurred_on, boro, reason, vendor, delay_min, check_name = 'ok' AS ok
FROM feed_decoded
