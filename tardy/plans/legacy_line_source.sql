SELECT file_name, line_no, len(parts) >= 12 AS shape_ok,
       parts[6] AS reason, parts[8] AS time_text, parts[10] AS boro, parts[11] AS vendor, parts[12] AS delay_text
FROM (
  SELECT file_name, line_no,
         string_split(
           regexp_replace(
             regexp_replace(regexp_replace(line, '\r$', ''), '(")([^";]+);([^"]+)(")', '"\2 \3"', 'g'),
             '(")([^";]+);([^"]+)(")', '"\2 \3"', 'g'),
           ';') AS parts
  FROM report_lines WHERE line_no <> 1
)
