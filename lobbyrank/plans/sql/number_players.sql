WITH records AS (
    SELECT * FROM raw_players
    WHERE NOT coalesce(game_id = 'game_id', false)
      AND NOT (game_id IS NULL AND league_index IS NULL AND age IS NULL AND hours_per_week IS NULL AND total_hours IS NULL AND apm IS NULL AND select_by_hotkeys IS NULL AND assign_to_hotkeys IS NULL AND unique_hotkeys IS NULL AND minimap_attacks IS NULL AND minimap_right_clicks IS NULL AND number_of_pacs IS NULL AND gap_between_pacs IS NULL AND action_latency IS NULL AND actions_in_pac IS NULL AND total_map_explored IS NULL AND workers_made IS NULL AND unique_units_made IS NULL AND complex_units_made IS NULL AND complex_abilities_used IS NULL))
SELECT source_file, line_no,
       CAST(row_number() OVER (ORDER BY source_file COLLATE "C", line_no) - 1 AS BIGINT) AS priority
FROM records
