WITH spec AS (SELECT attribute, bucket_width AS width, weight FROM feature_spec),
features AS (
    SELECT priority,
           CAST(league_index AS DOUBLE) AS mmr,
           CAST(action_latency AS DOUBLE) AS ping,
           CASE WHEN total_hours IS NULL OR total_hours = '"?"' THEN 0.0
                ELSE CAST(total_hours AS DOUBLE) END AS hrs
    FROM player_queue),
membership AS (
    SELECT f.priority, s.attribute AS kind,
           CAST(floor(CASE s.attribute WHEN 'mmr' THEN f.mmr WHEN 'ping' THEN f.ping ELSE f.hrs END
                      / s.width + 0.5) AS BIGINT) AS bucket,
           s.weight AS w
    FROM features f, spec s),
degree AS (SELECT kind, bucket, count(*) AS d FROM membership GROUP BY kind, bucket),
edge AS (SELECT m.priority, m.kind, m.bucket, m.w, g.d FROM membership m JOIN degree g USING (kind, bucket)),
n_entries AS (SELECT count(*) AS n FROM player_queue)
SELECT kind, bucket, d AS players, d / (SELECT count(*) FROM player_queue) AS share FROM degree
