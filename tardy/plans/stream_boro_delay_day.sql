SELECT window_start, boro, avg_delay FROM (
  SELECT CAST(occurred_on AS DATE) AS window_start, boro, avg(delay_min) AS avg_delay
  FROM feed_ok WHERE topic = 'delays.boro' AND boro <> '' AND delay_min > 0 GROUP BY 1, 2
) WHERE CAST(window_start AS TIMESTAMP) + INTERVAL 1 DAY <=
      (SELECT max(occurred_on) FROM feed_ok WHERE topic = 'delays.boro' AND boro <> '' AND delay_min > 0)
