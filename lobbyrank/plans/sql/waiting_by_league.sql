WITH msgs AS (SELECT DISTINCT event_id, epoch_us(event_time) AS sent, action, game_id, string_split(record, ',') AS f
              FROM queue_arrivals),
counted AS (
    SELECT *, lead(sent) OVER (PARTITION BY game_id ORDER BY sent, event_id) AS next_sent FROM msgs
    WHERE action = 'leave' OR (len(f) = 20 AND f[1] = game_id AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
                               AND regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?'))),
hours AS (
    SELECT unnest(generate_series(CAST(ceil(min(sent) / 3.6e9) AS BIGINT), CAST(floor(max(sent) / 3.6e9) AS BIGINT)))
           * 3600000000 AS hour
    FROM counted)
SELECT make_timestamp(hour) AS hour, CAST(floor(CAST(f[2] AS DOUBLE) + 0.5) AS BIGINT) AS league,
       count(*) AS waiting, CAST(sum(hour - sent) AS DOUBLE) / count(*) / 1e6 AS mean_wait_seconds
FROM hours JOIN counted ON sent <= hour AND (next_sent > hour OR next_sent IS NULL)
WHERE action = 'join'
GROUP BY ALL
