-- report_source: legacy_line_source.sql
SELECT file_name, line_no, occurred_on, boro, reason, vendor, delay_min FROM incidents
