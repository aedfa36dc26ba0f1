WITH msgs AS (SELECT DISTINCT event_id, event_time, ingest_time, action, game_id, record FROM queue_arrivals),
chk AS (
    SELECT *, string_split(record, ',') AS f FROM msgs),
checked AS (
    SELECT *, CASE WHEN action = 'leave' THEN true
                   WHEN action = 'join' THEN record IS NOT NULL AND len(f) = 20 AND f[1] = game_id
                        AND coalesce(regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?'), false)
                        AND coalesce(regexp_full_match(f[14], '-?[0-9]+(\.[0-9]+)?'), false)
                   ELSE false END AS valid
    FROM chk)
SELECT event_id, event_time, ingest_time, action, game_id, valid,
       ingest_time > event_time + INTERVAL 10 MINUTE AS late
FROM checked
