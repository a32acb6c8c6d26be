WITH parsed AS (
  SELECT source_file,
         CASE WHEN regexp_full_match(trim(parts[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(parts[1]) AS DATE) END AS day,
         trim(parts[2]) AS payload, line_no
  FROM (SELECT *, string_split(line, ';') AS parts FROM result_logs WHERE trim(line) <> '')
), parts AS (
  SELECT regexp_extract(source_file, '^results/([^/]+)/([^/]+)/([^/]+)/([^/]+)Result\.txt$', 1) AS run_id,
         regexp_extract(source_file, '^results/([^/]+)/([^/]+)/([^/]+)/([^/]+)Result\.txt$', 2) AS stack,
         regexp_extract(source_file, '^results/([^/]+)/([^/]+)/([^/]+)/([^/]+)Result\.txt$', 3) AS query,
         regexp_extract(source_file, '^results/([^/]+)/([^/]+)/([^/]+)/([^/]+)Result\.txt$', 4) AS grain,
         day, payload, line_no
  FROM parsed WHERE day IS NOT NULL
), last_line AS (
  SELECT run_id, stack, query, grain, day, arg_max(payload, line_no) AS payload
  FROM parts WHERE stack <> '' GROUP BY ALL
), stacks AS (
  SELECT DISTINCT run_id, query, grain, stack FROM parts WHERE stack <> ''
), pairs AS (
  SELECT a.run_id, a.query, a.grain, a.stack AS stack_a, b.stack AS stack_b
  FROM stacks a JOIN stacks b ON a.run_id = b.run_id AND a.query = b.query AND a.grain = b.grain
  WHERE a.stack < b.stack
), side_a AS (
  SELECT p.*, l.day, l.payload AS payload_a FROM pairs p JOIN last_line l
    ON l.run_id = p.run_id AND l.query = p.query AND l.grain = p.grain AND l.stack = p.stack_a
), side_b AS (
  SELECT p.*, l.day, l.payload AS payload_b FROM pairs p JOIN last_line l
    ON l.run_id = p.run_id AND l.query = p.query AND l.grain = p.grain AND l.stack = p.stack_b
)
SELECT coalesce(a.run_id, b.run_id) AS run, coalesce(a.query, b.query) AS query, coalesce(a.grain, b.grain) AS grain,
       coalesce(a.stack_a, b.stack_a) AS stack_a, coalesce(a.stack_b, b.stack_b) AS stack_b,
       coalesce(a.day, b.day) AS day, a.payload_a, b.payload_b,
       coalesce(a.payload_a = b.payload_b, false) AS same
FROM side_a a FULL OUTER JOIN side_b b
  ON a.run_id = b.run_id AND a.query = b.query AND a.grain = b.grain
 AND a.stack_a = b.stack_a AND a.stack_b = b.stack_b AND a.day = b.day
