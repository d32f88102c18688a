-- Users after applying each daily file in order: first play of the earliest file, last play of the latest.
WITH p AS (
    SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           ts, sessionId, itemInSession, log_file,
           TRY_CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS fdate
    FROM activity_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
)
, ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY log_file COLLATE "C", ts, sessionId, itemInSession) AS first_rn,
           row_number() OVER (PARTITION BY user_id ORDER BY log_file COLLATE "C" DESC, ts DESC, sessionId DESC, itemInSession DESC) AS last_rn
    FROM p
)
SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level
FROM ranked f JOIN ranked l ON f.user_id = l.user_id AND l.last_rn = 1
WHERE f.first_rn = 1
