SELECT source_file AS run, line_no,
       CASE WHEN regexp_full_match(trim(parts[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(parts[1]) AS DATE) END AS day,
       trim(parts[2]) AS payload,
       CASE WHEN regexp_full_match(trim(parts[3]), '-?[0-9]+') THEN TRY_CAST(trim(parts[3]) AS BIGINT) END AS latency_ns
FROM (SELECT *, string_split(line, ';') AS parts FROM result_logs WHERE trim(line) <> '')
