SELECT CAST(occurred_on AS DATE) AS window_start, vendor,
       CAST(sum(CASE WHEN reason = 'Heavy Traffic' THEN w ELSE 0 END) AS BIGINT) AS traffic,
       CAST(sum(CASE WHEN reason = 'Mechanical Problem' THEN w ELSE 0 END) AS BIGINT) AS mechanical,
       CAST(sum(CASE WHEN reason NOT IN ('Heavy Traffic', 'Mechanical Problem') THEN w ELSE 0 END) AS BIGINT) AS other,
       count(*) AS reports
FROM vendor_incidents GROUP BY 1, 2
