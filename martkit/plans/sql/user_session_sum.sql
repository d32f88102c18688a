-- Per user and name: sum of session ids over plays joined to every catalog
-- record with the same title and artist name.
WITH plays AS (
    SELECT * FROM activity_log WHERE page = 'NextSong'
),
users AS (
    SELECT user_id, first_name, last_name
    FROM (
        SELECT CAST(userId AS INTEGER) AS user_id,
               firstName AS first_name,
               lastName AS last_name,
               row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
                                  ORDER BY ts, sessionId, itemInSession, log_file COLLATE "C") AS rn
        FROM plays
        WHERE regexp_full_match(userId, '[0-9]+')
    )
    WHERE rn = 1
)
SELECT u.user_id, u.first_name, u.last_name, CAST(sum(p.sessionId) AS BIGINT) AS session_sum
FROM plays p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
JOIN users u ON regexp_full_match(p.userId, '[0-9]+') AND CAST(p.userId AS INTEGER) = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name
