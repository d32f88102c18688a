-- One row per run of consecutive plays at the same level, per user.
WITH p AS (
    SELECT * FROM (
        SELECT CAST(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession,
               row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file COLLATE "C") AS dup
        FROM activity_log
        WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND level IS NOT NULL AND ts IS NOT NULL
    ) WHERE dup = 1
),
marked AS (
    SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS start
    FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
),
runs AS (
    SELECT user_id, run, first(level) AS level, min(ts) AS from_ts, count(*) AS plays
    FROM numbered GROUP BY user_id, run
)
SELECT user_id, level, epoch_ms(from_ts) AS valid_from,
       epoch_ms(lead(from_ts) OVER (PARTITION BY user_id ORDER BY run)) AS valid_to,
       lead(run) OVER (PARTITION BY user_id ORDER BY run) IS NULL AS is_current,
       plays
FROM runs
