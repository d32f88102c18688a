-- Per user: sessions with plays and the summed span from first to last play.
WITH spans AS (
    SELECT CAST(userId AS INTEGER) AS user_id, sessionId, max(ts) - min(ts) AS span
    FROM activity_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')
    GROUP BY 1, 2
)
SELECT user_id, count(*) AS sessions, CAST(sum(span) AS BIGINT) AS time_on_site_ms
FROM spans
GROUP BY user_id
