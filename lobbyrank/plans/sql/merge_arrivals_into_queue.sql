WITH msgs AS (SELECT DISTINCT event_id, event_time, ingest_time, action, game_id, record FROM queue_arrivals),
chk AS (
    SELECT *, string_split(record, ',') AS f FROM msgs),
checked AS (
    SELECT *, CASE WHEN action = 'leave' THEN true
                   WHEN action = 'join' THEN record IS NOT NULL AND len(f) = 20 AND f[1] = game_id
                        AND coalesce(regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?'), false)
                        AND coalesce(regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?'), false)
                   ELSE false END AS valid
    FROM chk),
v AS (SELECT * FROM checked WHERE valid),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY event_time DESC, event_id DESC) AS r FROM v) t WHERE r = 1),
kept AS (SELECT q.* FROM player_queue q WHERE q.game_id NOT IN (SELECT game_id FROM last WHERE action = 'leave')),
app AS (SELECT *, row_number() OVER (ORDER BY event_time, event_id) - 1 AS rk FROM last
        WHERE action = 'join' AND game_id NOT IN (SELECT game_id FROM player_queue))
SELECT priority, CAST(NULL AS BIGINT) AS event_id, game_id, league_index, age, hours_per_week, total_hours, apm, select_by_hotkeys, assign_to_hotkeys, unique_hotkeys, minimap_attacks, minimap_right_clicks, number_of_pacs, gap_between_pacs, action_latency, actions_in_pac, total_map_explored, workers_made, unique_units_made, complex_units_made, complex_abilities_used FROM kept
UNION ALL
SELECT (SELECT max(priority) FROM player_queue) + 1 + rk, event_id, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20] FROM app
