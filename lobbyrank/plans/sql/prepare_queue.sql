WITH records AS (
    SELECT * FROM raw_players
    WHERE NOT coalesce(game_id = 'game_id', false)
      AND NOT (game_id IS NULL AND league_index IS NULL AND age IS NULL AND hours_per_week IS NULL AND total_hours IS NULL AND apm IS NULL AND select_by_hotkeys IS NULL AND assign_to_hotkeys IS NULL AND unique_hotkeys IS NULL AND minimap_attacks IS NULL AND minimap_right_clicks IS NULL AND number_of_pacs IS NULL AND gap_between_pacs IS NULL AND action_latency IS NULL AND actions_in_pac IS NULL AND total_map_explored IS NULL AND workers_made IS NULL AND unique_units_made IS NULL AND complex_units_made IS NULL AND complex_abilities_used IS NULL)),
ordered AS (SELECT *, row_number() OVER (ORDER BY source_file COLLATE "C", line_no) - 1 AS j FROM records),
m AS (SELECT least(1000, count(*)) AS m FROM records),
blk AS (SELECT * FROM ordered WHERE j < (SELECT m FROM m))
SELECT CAST(c.copy * (SELECT m FROM m) + b.j AS BIGINT) AS priority, b.source_file, b.line_no AS source_line_no, b.game_id, b.league_index, b.age, b.hours_per_week, b.total_hours, b.apm, b.select_by_hotkeys, b.assign_to_hotkeys, b.unique_hotkeys, b.minimap_attacks, b.minimap_right_clicks, b.number_of_pacs, b.gap_between_pacs, b.action_latency, b.actions_in_pac, b.total_map_explored, b.workers_made, b.unique_units_made, b.complex_units_made, b.complex_abilities_used
FROM blk b, range(2000) c(copy)
