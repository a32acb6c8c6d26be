SELECT grain, window_start, slot, rank, reason, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY grain, window_start, slot ORDER BY n DESC, reason) AS INTEGER) AS rank
  FROM (
    SELECT 'day' AS grain, CAST(occurred_on AS DATE) AS window_start, slot, reason, count(*) AS n
    FROM slot_incidents GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT 'week', CAST(time_bucket(INTERVAL 7 DAY, occurred_on, TIMESTAMP '1970-01-01') AS DATE), slot, reason, count(*)
    FROM slot_incidents GROUP BY 1, 2, 3, 4)
) WHERE rank <= 3
