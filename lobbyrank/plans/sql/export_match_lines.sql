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
n_entries AS (SELECT count(*) AS n FROM player_queue),
p0 AS MATERIALIZED (SELECT CAST(0 AS BIGINT) AS priority, CAST(1.0 AS DOUBLE) AS s),
q0 AS MATERIALIZED (SELECT CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS BIGINT) AS bucket, CAST(0.0 AS DOUBLE) AS s WHERE false),
q1 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p0 p USING (priority) GROUP BY e.kind, e.bucket),
p1 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q0 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q2 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p1 p USING (priority) GROUP BY e.kind, e.bucket),
p2 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q1 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q3 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p2 p USING (priority) GROUP BY e.kind, e.bucket),
p3 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q2 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q4 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p3 p USING (priority) GROUP BY e.kind, e.bucket),
p4 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q3 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q5 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p4 p USING (priority) GROUP BY e.kind, e.bucket),
p5 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q4 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q6 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p5 p USING (priority) GROUP BY e.kind, e.bucket),
p6 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q5 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q7 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p6 p USING (priority) GROUP BY e.kind, e.bucket),
p7 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q6 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q8 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p7 p USING (priority) GROUP BY e.kind, e.bucket),
p8 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q7 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q9 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p8 p USING (priority) GROUP BY e.kind, e.bucket),
p9 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q8 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
q10 AS MATERIALIZED (
    SELECT e.kind, e.bucket, sum(0.8 * e.w * p.s) AS s
    FROM edge e JOIN p9 p USING (priority) GROUP BY e.kind, e.bucket),
p10 AS MATERIALIZED (
    SELECT priority, sum(s) AS s FROM (
        SELECT e.priority, 0.8 * q.s / e.d AS s FROM edge e JOIN q9 q USING (kind, bucket)
        UNION ALL SELECT CAST(0 AS BIGINT), 0.2) t
    GROUP BY priority),
best AS (SELECT priority FROM p10 WHERE priority <> 0 AND s > 0
         ORDER BY round(s * (SELECT n FROM n_entries), 9) DESC, priority LIMIT 1),
grp AS (SELECT CAST(0 AS BIGINT) AS priority UNION ALL SELECT priority FROM best)
SELECT q.priority, coalesce(game_id, '') || ',' || coalesce(league_index, '') || ',' || coalesce(age, '') || ',' || coalesce(hours_per_week, '') || ',' || coalesce(total_hours, '') || ',' || coalesce(apm, '') || ',' || coalesce(select_by_hotkeys, '') || ',' || coalesce(assign_to_hotkeys, '') || ',' || coalesce(unique_hotkeys, '') || ',' || coalesce(minimap_attacks, '') || ',' || coalesce(minimap_right_clicks, '') || ',' || coalesce(number_of_pacs, '') || ',' || coalesce(gap_between_pacs, '') || ',' || coalesce(action_latency, '') || ',' || coalesce(actions_in_pac, '') || ',' || coalesce(total_map_explored, '') || ',' || coalesce(workers_made, '') || ',' || coalesce(unique_units_made, '') || ',' || coalesce(complex_units_made, '') || ',' || coalesce(complex_abilities_used, '') AS line
FROM player_queue q JOIN grp USING (priority)
