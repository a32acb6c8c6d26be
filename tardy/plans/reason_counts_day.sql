SELECT CAST(occurred_on AS DATE) AS window_start, slot, reason, count(*) AS n
FROM slot_incidents GROUP BY 1, 2, 3
