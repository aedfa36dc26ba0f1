WITH kept AS (SELECT priority, game_id, min(priority) OVER (PARTITION BY game_id) AS kept_priority FROM player_queue)
SELECT priority, game_id, kept_priority,
       CASE WHEN priority = kept_priority THEN CAST(priority - coalesce(sum(CAST(priority <> kept_priority AS INTEGER))
            OVER (ORDER BY priority ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) END AS new_priority
FROM kept
