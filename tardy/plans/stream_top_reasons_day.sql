WITH kept AS (
  SELECT * FROM (
    SELECT *, CASE WHEN tod > 18000000000 AND tod < 43140000000 THEN 'AM : 5:00-11:59'
                   WHEN tod > 43200000000 AND tod < 68400000000 THEN 'PM : 12:00-19:00' END AS slot
    FROM (SELECT *, ((epoch_us(occurred_on) % 86400000000) + 86400000000) % 86400000000 AS tod
          FROM feed_ok WHERE topic = 'delays.reason' AND reason <> '')
  ) WHERE slot IS NOT NULL
), counted AS (
  SELECT CAST(occurred_on AS DATE) AS window_start, slot, reason, count(*) AS n FROM kept GROUP BY 1, 2, 3
)
SELECT window_start, slot, rank, reason, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start, slot ORDER BY n DESC, reason) AS INTEGER) AS rank
  FROM counted
  WHERE CAST(window_start AS TIMESTAMP) + INTERVAL 1 DAY <= (SELECT max(occurred_on) FROM kept)
) WHERE rank <= 3
