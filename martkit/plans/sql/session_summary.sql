-- One row per (session, user): events, plays, first and last time, seconds of music.
WITH events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) AS rn
        FROM activity_log
    ) WHERE rn = 1
)
SELECT sessionId AS session_id,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       epoch_ms(min(ts)) AS first_ts,
       epoch_ms(max(ts)) AS last_ts,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds
FROM events
GROUP BY 1, 2
