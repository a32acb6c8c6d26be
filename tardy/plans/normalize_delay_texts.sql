SELECT delay_text, count(*) AS n, any_value(delay_min) AS delay_min
FROM checked_reports GROUP BY delay_text
