SELECT CAST(occurred_on AS DATE) AS window_start, boro, avg(delay_min) AS avg_delay
FROM incidents WHERE boro <> '' AND delay_min > 0
GROUP BY 1, 2
