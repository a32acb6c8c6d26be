WITH kept AS (
  SELECT message_id, topic, occurred_on FROM feed_ok
  WHERE (topic = 'delays.boro' AND boro <> '' AND delay_min > 0)
     OR (topic = 'delays.vendor' AND vendor <> '' AND reason <> '' AND delay_min <> 0)
     OR (topic = 'delays.reason' AND reason <> '' AND (
           (((epoch_us(occurred_on) % 86400000000) + 86400000000) % 86400000000 > 18000000000
            AND ((epoch_us(occurred_on) % 86400000000) + 86400000000) % 86400000000 < 43140000000)
        OR (((epoch_us(occurred_on) % 86400000000) + 86400000000) % 86400000000 > 43200000000
            AND ((epoch_us(occurred_on) % 86400000000) + 86400000000) % 86400000000 < 68400000000)))
), scanned AS (
  SELECT *, max(occurred_on) OVER (PARTITION BY topic ORDER BY message_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM kept
)
SELECT message_id, topic,
       coalesce(CAST(CAST(occurred_on AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY <= newest_before, false) AS late_day,
       coalesce(time_bucket(INTERVAL 7 DAY, occurred_on, TIMESTAMP '1970-01-01') + INTERVAL 7 DAY <= newest_before, false) AS late_week,
       CASE WHEN topic = 'delays.boro'
            THEN coalesce(date_trunc('month', occurred_on) + INTERVAL 1 MONTH <= newest_before, false) END AS late_month
FROM scanned
