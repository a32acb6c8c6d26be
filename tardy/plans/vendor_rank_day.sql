SELECT window_start, rank, vendor, tenths / 10.0 AS score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY tenths DESC, vendor) AS INTEGER) AS rank
  FROM (SELECT CAST(occurred_on AS DATE) AS window_start, vendor,
               3 * sum(CASE WHEN reason = 'Heavy Traffic' THEN w ELSE 0 END)
             + 5 * sum(CASE WHEN reason = 'Mechanical Problem' THEN w ELSE 0 END)
             + 2 * sum(CASE WHEN reason NOT IN ('Heavy Traffic', 'Mechanical Problem') THEN w ELSE 0 END) AS tenths
        FROM vendor_incidents GROUP BY 1, 2)
) WHERE rank <= 5
