-- Feed messages decoded as the consumers decode them, in DuckDB SQL.
-- Defines feed_decoded (every message, with its first failed check) and
-- feed_ok (valid messages only).
feed_parts AS (
  SELECT message_id, topic, publish_time, value, string_split(value, ';') AS parts
  FROM feed_messages
), feed_fields AS (
  SELECT *,
         len(parts) AS nf,
         CASE topic WHEN 'delays.boro' THEN 3 WHEN 'delays.reason' THEN 2 WHEN 'delays.vendor' THEN 4 END AS expected,
         CASE topic WHEN 'delays.boro' THEN parts[1] WHEN 'delays.reason' THEN parts[2]
                    WHEN 'delays.vendor' THEN parts[2] END AS time_text,
         CASE topic WHEN 'delays.boro' THEN parts[3] WHEN 'delays.vendor' THEN parts[4] END AS delay_text,
         CASE topic WHEN 'delays.boro' THEN parts[2] END AS boro_text,
         CASE topic WHEN 'delays.reason' THEN parts[1] WHEN 'delays.vendor' THEN parts[1] END AS reason_text,
         CASE topic WHEN 'delays.vendor' THEN parts[3] END AS vendor_text
  FROM feed_parts
), feed_typed AS (
  SELECT *,
         coalesce(nf = expected, false) AS shape_ok,
         CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S')
                   + to_microseconds(CAST(rpad(substr(time_text, 21, 6), 6, '0') AS BIGINT))
         END AS ts,
         coalesce(regexp_full_match(delay_text, '[+-]?[0-9]+')
                  AND TRY_CAST(delay_text AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AS delay_ok
  FROM feed_fields
), feed_decoded AS (
  SELECT message_id, topic, publish_time,
         CASE WHEN shape_ok THEN ts END AS occurred_on,
         CASE WHEN shape_ok THEN boro_text END AS boro,
         CASE WHEN shape_ok THEN reason_text END AS reason,
         CASE WHEN shape_ok THEN vendor_text END AS vendor,
         CASE WHEN shape_ok AND topic IN ('delays.boro', 'delays.vendor') AND delay_ok
              THEN CAST(delay_text AS INTEGER) END AS delay_min,
         CASE WHEN NOT shape_ok THEN 'bad_shape'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN topic IN ('delays.boro', 'delays.vendor') AND NOT delay_ok THEN 'bad_delay'
              ELSE 'ok' END AS check_name
  FROM feed_typed
), feed_ok AS (
  SELECT * FROM feed_decoded WHERE check_name = 'ok'
)
