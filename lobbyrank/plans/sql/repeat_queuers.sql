SELECT game_id, count(*) AS entries, min(priority) AS first_priority,
       max(priority) AS last_priority,
       count(*) / (SELECT count(*) FROM player_queue) AS share
FROM player_queue GROUP BY game_id HAVING count(*) >= 2
