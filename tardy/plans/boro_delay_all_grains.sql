SELECT 'day' AS grain, CAST(occurred_on AS DATE) AS window_start, boro, avg(delay_min) AS avg_delay
FROM incidents WHERE boro <> '' AND delay_min > 0 GROUP BY 1, 2, 3
UNION ALL
SELECT 'week', CAST(time_bucket(INTERVAL 7 DAY, occurred_on, TIMESTAMP '1970-01-01') AS DATE), boro, avg(delay_min)
FROM incidents WHERE boro <> '' AND delay_min > 0 GROUP BY 1, 2, 3
UNION ALL
SELECT 'month', CAST(date_trunc('month', occurred_on) AS DATE), boro, avg(delay_min)
FROM incidents WHERE boro <> '' AND delay_min > 0 GROUP BY 1, 2, 3
