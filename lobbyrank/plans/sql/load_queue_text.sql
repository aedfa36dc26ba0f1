WITH parsed AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
    FROM queue_lines),
split AS (SELECT *, string_split(text, ',') AS f FROM parsed),
shaped AS (
    SELECT *,
        CASE WHEN text = '' THEN 'blank'
             WHEN len(f) <> 21 THEN 'bad_field_count'
             WHEN NOT coalesce(regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?'), false)
               OR NOT coalesce(regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?'), false)
               OR NOT (coalesce(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'), false) OR f[5] = '' OR f[5] = '"?"')
               OR NOT coalesce(regexp_full_match(f[21], '[0-9]+'), false)
               OR TRY_CAST(f[21] AS BIGINT) IS NULL THEN 'bad_value'
        END AS shape
    FROM split),
good AS (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY file_name COLLATE "C", line_no) AS copy_no
    FROM shaped WHERE shape IS NULL),
firsts AS (SELECT *, count(*) OVER (PARTITION BY CAST(f[21] AS BIGINT)) AS lines_with_priority
           FROM good WHERE copy_no = 1),
classified AS (
    SELECT s.file_name, s.line_no, s.f,
           coalesce(s.shape, CASE WHEN fi.line_no IS NULL THEN 'repeat'
                                  WHEN fi.lines_with_priority > 1 THEN 'conflict' ELSE 'valid' END) AS class
    FROM shaped s LEFT JOIN firsts fi ON s.file_name = fi.file_name AND s.line_no = fi.line_no)
SELECT CAST(f[21] AS BIGINT) AS priority, f[1] AS game_id, f[2] AS league_index, f[3] AS age, f[4] AS hours_per_week, f[5] AS total_hours, f[6] AS apm, f[7] AS select_by_hotkeys, f[8] AS assign_to_hotkeys, f[9] AS unique_hotkeys, f[10] AS minimap_attacks, f[11] AS minimap_right_clicks, f[12] AS number_of_pacs, f[13] AS gap_between_pacs, f[14] AS action_latency, f[15] AS actions_in_pac, f[16] AS total_map_explored, f[17] AS workers_made, f[18] AS unique_units_made, f[19] AS complex_units_made, f[20] AS complex_abilities_used
FROM classified WHERE class = 'valid'
