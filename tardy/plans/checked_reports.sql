-- Report rows cleaned as the ingest cleans them, in DuckDB SQL, written
-- independently of the Spark code so the two can check each other.
-- Reads the CTE report_source (file_name, line_no, shape_ok, reason, time_text,
-- boro, vendor, delay_text) and defines checked_status (every row with its
-- status) and incidents.
raw_fields AS (
  SELECT file_name, line_no, shape_ok,
         coalesce(reason, '') AS reason,
         coalesce(boro, '') AS boro,
         coalesce(vendor, '') AS vendor,
         time_text,
         coalesce(delay_text, '') AS delay_text,
         lower(coalesce(delay_text, '')) AS s
  FROM report_source
), split_runs AS (
  SELECT *,
         regexp_extract_all(s, '[0-9]+') AS nums,
         regexp_extract_all(s, '[^0-9]+') AS lits
  FROM raw_fields
), numbered AS (
  SELECT *,
         len(nums) AS nn,
         len(lits) AS nl,
         CASE WHEN TRY_CAST(nums[1] AS HUGEINT) <= 2147483647 THEN TRY_CAST(nums[1] AS BIGINT) END AS n0,
         CASE WHEN TRY_CAST(nums[2] AS HUGEINT) <= 2147483647 THEN TRY_CAST(nums[2] AS BIGINT) END AS n1,
         coalesce(contains(lits[1], 'h'), false) AS l0h,
         contains(s, 'm') AS has_m,
         contains(s, 'h') AS has_h,
         len(list_filter(lits, lambda x: x = 'h')) AS h_runs
  FROM split_runs
), minutes AS (
  SELECT *,
    CASE
      WHEN s = '' THEN NULL
      WHEN nl = 2 AND has_m AND has_h THEN
        CASE WHEN nn = 2 THEN CASE WHEN l0h THEN n0 * 60 + n1 ELSE (n0 + n1 * 60 + 1) // 2 END END
      WHEN nn = 2 AND h_runs = 2 THEN NULL
      WHEN has_m THEN
        CASE WHEN nn = 1 THEN n0 WHEN nn = 2 THEN (n0 + n1 + 1) // 2 END
      WHEN has_h THEN
        CASE WHEN nn = 1 THEN n0 * 60
             WHEN nn = 2 AND nums[1] = '1' AND nums[2] = '2' THEN 30
             WHEN nn = 2 AND nums[1] = '1' AND nums[2] = '5' THEN 90
             WHEN nn = 2 THEN CASE WHEN l0h THEN (n0 * 60 + n1 + 1) // 2 ELSE (n0 + n1 * 60 + 1) // 2 END
        END
      WHEN nn = 2 THEN (n0 + n1 + 1) // 2
      WHEN regexp_full_match(s, '[+-]?[0-9]+')
           AND TRY_CAST(s AS HUGEINT) BETWEEN -2147483648 AND 2147483647
        THEN abs(TRY_CAST(s AS BIGINT))
    END AS m_big
  FROM numbered
), checked_reports AS (
  SELECT file_name, line_no, shape_ok, reason, boro, vendor, time_text, delay_text,
         CAST(CASE WHEN m_big <= 2147483647 THEN m_big END AS INTEGER) AS delay_min,
         CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S')
                   + to_microseconds(CAST(rpad(substr(time_text, 21, 6), 6, '0') AS BIGINT))
         END AS occurred_on
  FROM minutes
), checked_status AS (
  SELECT *,
         CASE WHEN NOT shape_ok THEN 'malformed'
              WHEN delay_min IS NULL THEN 'no_delay'
              WHEN delay_min > 300 THEN 'over_limit'
              WHEN occurred_on IS NULL THEN 'bad_time'
              ELSE 'ok' END AS status
  FROM checked_reports
), incidents AS (
  SELECT file_name, line_no, occurred_on, boro, reason, vendor, delay_min FROM checked_status WHERE status = 'ok'
), slotted AS (
  SELECT *,
         CASE WHEN tod > 5 * 3600 * 1000000::BIGINT AND tod < (11 * 3600 + 59 * 60) * 1000000::BIGINT THEN 'AM : 5:00-11:59'
              WHEN tod > 12 * 3600 * 1000000::BIGINT AND tod < 19 * 3600 * 1000000::BIGINT THEN 'PM : 12:00-19:00'
         END AS slot
  FROM (SELECT *, ((epoch_us(occurred_on) % 86400000000) + 86400000000) % 86400000000 AS tod
        FROM incidents WHERE reason <> '')
), slot_incidents AS (
  SELECT * FROM slotted WHERE slot IS NOT NULL
), vendor_incidents AS (
  SELECT *, CASE WHEN delay_min > 30 THEN 2 ELSE 1 END AS w
  FROM incidents WHERE vendor <> '' AND reason <> '' AND delay_min <> 0
)
