WITH kept AS (
  SELECT *, CASE WHEN delay_min > 30 THEN 2 ELSE 1 END AS w
  FROM feed_ok WHERE topic = 'delays.vendor' AND vendor <> '' AND reason <> '' AND delay_min <> 0
), scored AS (
  SELECT CAST(occurred_on AS DATE) AS window_start, vendor,
         3 * sum(CASE WHEN reason = 'Heavy Traffic' THEN w ELSE 0 END)
       + 5 * sum(CASE WHEN reason = 'Mechanical Problem' THEN w ELSE 0 END)
       + 2 * sum(CASE WHEN reason NOT IN ('Heavy Traffic', 'Mechanical Problem') THEN w ELSE 0 END) AS tenths
  FROM kept GROUP BY 1, 2
)
SELECT window_start, rank, vendor, tenths / 10.0 AS score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY tenths DESC, vendor) AS INTEGER) AS rank
  FROM scored
  WHERE CAST(window_start AS TIMESTAMP) + INTERVAL 1 DAY <= (SELECT max(occurred_on) FROM kept)
) WHERE rank <= 5
