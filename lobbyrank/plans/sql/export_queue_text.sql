SELECT priority, coalesce(game_id, '') || ',' || coalesce(league_index, '') || ',' || coalesce(age, '') || ',' || coalesce(hours_per_week, '') || ',' || coalesce(total_hours, '') || ',' || coalesce(apm, '') || ',' || coalesce(select_by_hotkeys, '') || ',' || coalesce(assign_to_hotkeys, '') || ',' || coalesce(unique_hotkeys, '') || ',' || coalesce(minimap_attacks, '') || ',' || coalesce(minimap_right_clicks, '') || ',' || coalesce(number_of_pacs, '') || ',' || coalesce(gap_between_pacs, '') || ',' || coalesce(action_latency, '') || ',' || coalesce(actions_in_pac, '') || ',' || coalesce(total_map_explored, '') || ',' || coalesce(workers_made, '') || ',' || coalesce(unique_units_made, '') || ',' || coalesce(complex_units_made, '') || ',' || coalesce(complex_abilities_used, '') || ',' || CAST(priority AS VARCHAR) AS line FROM player_queue
