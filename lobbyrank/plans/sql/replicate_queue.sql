WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY priority) - 1 AS j FROM player_queue),
m AS (SELECT least(1000, count(*)) AS m FROM player_queue),
blk AS (SELECT * FROM ordered WHERE j < (SELECT m FROM m))
SELECT CAST(c.copy * (SELECT m FROM m) + b.j AS BIGINT) AS priority, b.priority AS source_priority, b.game_id, b.league_index, b.age, b.hours_per_week, b.total_hours, b.apm, b.select_by_hotkeys, b.assign_to_hotkeys, b.unique_hotkeys, b.minimap_attacks, b.minimap_right_clicks, b.number_of_pacs, b.gap_between_pacs, b.action_latency, b.actions_in_pac, b.total_map_explored, b.workers_made, b.unique_units_made, b.complex_units_made, b.complex_abilities_used
FROM blk b, range(2000) c(copy)
