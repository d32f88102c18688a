-- Plan changes per UTC day and direction, with the listeners who made them.
WITH p AS (
    SELECT * FROM (
        SELECT CAST(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession,
               row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file COLLATE "C") AS dup
        FROM activity_log
        WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND level IS NOT NULL AND ts IS NOT NULL
    ) WHERE dup = 1
),
marked AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev
    FROM p
)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, prev AS from_level, level AS to_level,
       count(*) AS changes, count(DISTINCT user_id) AS listeners
FROM marked
WHERE prev IS NOT NULL AND prev <> level
GROUP BY 1, 2, 3
