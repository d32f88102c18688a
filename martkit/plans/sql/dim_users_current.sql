-- One row per user: names and gender from the first play, level from the latest.
WITH plays AS (
    SELECT CAST(userId AS INTEGER) AS user_id, *,
           row_number() OVER (PARTITION BY CAST(userId AS INTEGER) ORDER BY ts, sessionId, itemInSession, log_file COLLATE "C") AS first_rn,
           row_number() OVER (PARTITION BY CAST(userId AS INTEGER) ORDER BY ts DESC, sessionId DESC, itemInSession DESC, log_file COLLATE "C") AS last_rn
    FROM activity_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM plays f JOIN plays l ON f.user_id = l.user_id AND l.last_rn = 1
WHERE f.first_rn = 1
