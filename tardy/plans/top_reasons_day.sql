SELECT window_start, slot, rank, reason, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start, slot ORDER BY n DESC, reason) AS INTEGER) AS rank
  FROM (SELECT CAST(occurred_on AS DATE) AS window_start, slot, reason, count(*) AS n FROM slot_incidents GROUP BY 1, 2, 3)
) WHERE rank <= 3
