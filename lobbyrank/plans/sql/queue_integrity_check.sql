WITH pc AS (SELECT priority, count(*) AS c FROM player_queue GROUP BY priority),
gc AS (SELECT game_id, count(*) AS c FROM player_queue GROUP BY game_id)
SELECT (SELECT count(*) FROM player_queue) AS entries,
       coalesce((SELECT bool_or(priority = 0) FROM pc), false) AS has_head,
       (SELECT count(*) FROM pc WHERE c > 1) AS repeated_priorities,
       (SELECT min(priority) FROM pc) AS min_priority,
       (SELECT max(priority) FROM pc) AS max_priority,
       (SELECT max(priority) - min(priority) + 1 - count(*) FROM pc) AS gaps,
       (SELECT count(*) FROM gc WHERE c > 1) AS repeated_game_ids,
       coalesce((SELECT bool_or(priority = 0) FROM pc), false)
         AND (SELECT count(*) FROM pc WHERE c > 1) = 0 AS matchable
