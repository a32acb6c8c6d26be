SELECT run, count(latency_ns) AS n, avg(latency_ns / 1e9) AS mean_s,
       var_samp(latency_ns / 1e9) AS var_s, stddev_samp(latency_ns / 1e9) AS std_s
FROM (
  SELECT source_file AS run,
         CASE WHEN regexp_full_match(trim(parts[3]), '-?[0-9]+') THEN TRY_CAST(trim(parts[3]) AS BIGINT) END AS latency_ns
  FROM (SELECT *, string_split(line, ';') AS parts FROM result_logs WHERE trim(line) <> '')
) GROUP BY run
