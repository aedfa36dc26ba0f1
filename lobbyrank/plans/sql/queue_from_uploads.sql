WITH parsed AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
    FROM upload_lines WHERE line_no > 1),
split AS (SELECT *, string_split(text, ',') AS f FROM parsed WHERE text <> ''),
records AS (
    SELECT file_name, line_no, text,
        row_number() OVER (ORDER BY file_name COLLATE "C", line_no) - 1 AS priority
    FROM split
    WHERE len(f) = 20
      AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?')
      AND (regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') OR f[5] IN ('', '"?"')))
SELECT priority, file_name, line_no, text || ',' || priority AS line
FROM records
