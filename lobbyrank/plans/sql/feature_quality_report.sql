WITH records AS (
    SELECT * FROM raw_players
    WHERE NOT coalesce(game_id = 'game_id', false)
      AND NOT (game_id IS NULL AND league_index IS NULL AND age IS NULL AND hours_per_week IS NULL AND total_hours IS NULL AND apm IS NULL AND select_by_hotkeys IS NULL AND assign_to_hotkeys IS NULL AND unique_hotkeys IS NULL AND minimap_attacks IS NULL AND minimap_right_clicks IS NULL AND number_of_pacs IS NULL AND gap_between_pacs IS NULL AND action_latency IS NULL AND actions_in_pac IS NULL AND total_map_explored IS NULL AND workers_made IS NULL AND unique_units_made IS NULL AND complex_units_made IS NULL AND complex_abilities_used IS NULL))
SELECT 'league_index' AS source_column, count(*) AS rows,
       count(*) FILTER (WHERE league_index IS NULL) AS nulls,
       count(*) FILTER (WHERE league_index = '"?"') AS missing_tokens,
       count(*) FILTER (WHERE league_index IS NOT NULL AND league_index <> '"?"' AND NOT regexp_full_match(league_index, '^-?[0-9]+(\.[0-9]+)?$')) AS non_numeric,
       min(CASE WHEN regexp_full_match(league_index, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(league_index AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(league_index, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(league_index AS DOUBLE) END) AS max_value
FROM records
UNION ALL
SELECT 'action_latency' AS source_column, count(*) AS rows,
       count(*) FILTER (WHERE action_latency IS NULL) AS nulls,
       count(*) FILTER (WHERE action_latency = '"?"') AS missing_tokens,
       count(*) FILTER (WHERE action_latency IS NOT NULL AND action_latency <> '"?"' AND NOT regexp_full_match(action_latency, '^-?[0-9]+(\.[0-9]+)?$')) AS non_numeric,
       min(CASE WHEN regexp_full_match(action_latency, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(action_latency AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(action_latency, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(action_latency AS DOUBLE) END) AS max_value
FROM records
UNION ALL
SELECT 'total_hours' AS source_column, count(*) AS rows,
       count(*) FILTER (WHERE total_hours IS NULL) AS nulls,
       count(*) FILTER (WHERE total_hours = '"?"') AS missing_tokens,
       count(*) FILTER (WHERE total_hours IS NOT NULL AND total_hours <> '"?"' AND NOT regexp_full_match(total_hours, '^-?[0-9]+(\.[0-9]+)?$')) AS non_numeric,
       min(CASE WHEN regexp_full_match(total_hours, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(total_hours AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(total_hours, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(total_hours AS DOUBLE) END) AS max_value
FROM records
