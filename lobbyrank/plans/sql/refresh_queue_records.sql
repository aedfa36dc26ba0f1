WITH records AS (
    SELECT DISTINCT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM upload_lines WHERE line_no > 1),
newest AS (
    SELECT * FROM records
    WHERE len(f) = 20 AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?')
      AND (f[5] IN ('', '"?"') OR regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'))
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1)
SELECT q.priority, q.game_id,
       CASE WHEN n.f IS NULL THEN q.league_index ELSE nullif(n.f[2], '') END AS league_index,
       CASE WHEN n.f IS NULL THEN q.age ELSE nullif(n.f[3], '') END AS age,
       CASE WHEN n.f IS NULL THEN q.hours_per_week ELSE nullif(n.f[4], '') END AS hours_per_week,
       CASE WHEN n.f IS NULL THEN q.total_hours ELSE nullif(n.f[5], '') END AS total_hours,
       CASE WHEN n.f IS NULL THEN q.apm ELSE nullif(n.f[6], '') END AS apm,
       CASE WHEN n.f IS NULL THEN q.select_by_hotkeys ELSE nullif(n.f[7], '') END AS select_by_hotkeys,
       CASE WHEN n.f IS NULL THEN q.assign_to_hotkeys ELSE nullif(n.f[8], '') END AS assign_to_hotkeys,
       CASE WHEN n.f IS NULL THEN q.unique_hotkeys ELSE nullif(n.f[9], '') END AS unique_hotkeys,
       CASE WHEN n.f IS NULL THEN q.minimap_attacks ELSE nullif(n.f[10], '') END AS minimap_attacks,
       CASE WHEN n.f IS NULL THEN q.minimap_right_clicks ELSE nullif(n.f[11], '') END AS minimap_right_clicks,
       CASE WHEN n.f IS NULL THEN q.number_of_pacs ELSE nullif(n.f[12], '') END AS number_of_pacs,
       CASE WHEN n.f IS NULL THEN q.gap_between_pacs ELSE nullif(n.f[13], '') END AS gap_between_pacs,
       CASE WHEN n.f IS NULL THEN q.action_latency ELSE nullif(n.f[14], '') END AS action_latency,
       CASE WHEN n.f IS NULL THEN q.actions_in_pac ELSE nullif(n.f[15], '') END AS actions_in_pac,
       CASE WHEN n.f IS NULL THEN q.total_map_explored ELSE nullif(n.f[16], '') END AS total_map_explored,
       CASE WHEN n.f IS NULL THEN q.workers_made ELSE nullif(n.f[17], '') END AS workers_made,
       CASE WHEN n.f IS NULL THEN q.unique_units_made ELSE nullif(n.f[18], '') END AS unique_units_made,
       CASE WHEN n.f IS NULL THEN q.complex_units_made ELSE nullif(n.f[19], '') END AS complex_units_made,
       CASE WHEN n.f IS NULL THEN q.complex_abilities_used ELSE nullif(n.f[20], '') END AS complex_abilities_used,
       n.file_name, n.line_no
FROM player_queue q LEFT JOIN newest n ON n.f[1] = q.game_id
