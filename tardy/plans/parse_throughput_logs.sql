WITH fields AS (
  SELECT source_file AS run, line_no,
         regexp_replace(trim(parts[1]), '^"(.*)"$', '\1') AS t,
         regexp_extract(trim(parts[2]), '-?[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?', 0) AS out_found,
         regexp_extract(trim(parts[3]), '-?[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?', 0) AS in_found
  FROM (SELECT *, string_split(line, ';') AS parts FROM throughput_logs WHERE line_no <> 1 AND trim(line) <> '')
)
SELECT run, line_no,
       CASE WHEN regexp_full_match(t, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND CAST(t[1:2] AS INTEGER) < 24 AND CAST(t[4:5] AS INTEGER) < 60 AND CAST(t[7:8] AS INTEGER) < 60
            THEN CAST(t[1:2] AS INTEGER) * 3600 + CAST(t[4:5] AS INTEGER) * 60 + CAST(t[7:8] AS INTEGER) END AS tod_s,
       CASE WHEN coalesce(out_found, '') <> '' AND (NOT contains(out_found, ',') OR regexp_full_match(out_found, '-?[0-9]+(?:,[0-9]{3})*(?:[.eE].*)?'))
            THEN TRY_CAST(replace(out_found, ',', '') AS DOUBLE) END AS out_rate,
       CASE WHEN coalesce(in_found, '') <> '' AND (NOT contains(in_found, ',') OR regexp_full_match(in_found, '-?[0-9]+(?:,[0-9]{3})*(?:[.eE].*)?'))
            THEN TRY_CAST(replace(in_found, ',', '') AS DOUBLE) END AS in_rate
FROM fields
