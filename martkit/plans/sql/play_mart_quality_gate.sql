-- Not-empty, null-key and duplicate-key checks of the five tables of the upsert build.
WITH t_songplays AS (
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file COLLATE "C") AS rn
        FROM activity_log WHERE page = 'NextSong'
    ) WHERE rn = 1
),
best AS (
    SELECT title, artist_name, duration, min(struct_pack(s := song_id, a := artist_id)) AS m
    FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER () AS songplay_id, epoch_ms(p.ts) AS start_time, CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id, p.level, b.m.s AS song_id, b.m.a AS artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN best b ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
),
t_users AS (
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
),
t_songs AS (
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file COLLATE "C") AS first_rn,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file COLLATE "C" DESC) AS last_rn
    FROM song_catalog
    WHERE song_id IS NOT NULL
)
SELECT f.song_id, f.title, f.artist_id, CAST(l.year AS INTEGER) AS year, f.duration
FROM ranked f JOIN ranked l ON f.song_id = l.song_id AND l.last_rn = 1
WHERE f.first_rn = 1
),
t_artists AS (
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file COLLATE "C", song_id COLLATE "C") AS first_rn,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file COLLATE "C" DESC, song_id COLLATE "C" DESC) AS last_rn
    FROM song_catalog
    WHERE artist_id IS NOT NULL
)
SELECT f.artist_id, f.artist_name AS name, l.artist_location AS location,
       f.artist_latitude AS latitude, f.artist_longitude AS longitude
FROM ranked f JOIN ranked l ON f.artist_id = l.artist_id AND l.last_rn = 1
WHERE f.first_rn = 1
),
t_time AS (
WITH t AS (
    SELECT DISTINCT epoch_ms(ts) AS start_time
    FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM t
)
SELECT 'not_empty' AS check, 'songplays' AS table_name, count(*) AS observed, 1 AS expected, count(*) >= 1 AS passed FROM t_songplays
UNION ALL
SELECT 'null_key', 'songplays', count(*) FILTER (WHERE songplay_id IS NULL), 0, count(*) FILTER (WHERE songplay_id IS NULL) = 0 FROM t_songplays
UNION ALL
SELECT 'duplicate_key', 'songplays', count(*) - count(DISTINCT songplay_id) FILTER (WHERE songplay_id IS NOT NULL) - count(*) FILTER (WHERE songplay_id IS NULL), 0, count(*) - count(DISTINCT songplay_id) FILTER (WHERE songplay_id IS NOT NULL) - count(*) FILTER (WHERE songplay_id IS NULL) = 0 FROM t_songplays
UNION ALL
SELECT 'not_empty' AS check, 'users' AS table_name, count(*) AS observed, 1 AS expected, count(*) >= 1 AS passed FROM t_users
UNION ALL
SELECT 'null_key', 'users', count(*) FILTER (WHERE user_id IS NULL), 0, count(*) FILTER (WHERE user_id IS NULL) = 0 FROM t_users
UNION ALL
SELECT 'duplicate_key', 'users', count(*) - count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL) - count(*) FILTER (WHERE user_id IS NULL), 0, count(*) - count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL) - count(*) FILTER (WHERE user_id IS NULL) = 0 FROM t_users
UNION ALL
SELECT 'not_empty' AS check, 'songs' AS table_name, count(*) AS observed, 1 AS expected, count(*) >= 1 AS passed FROM t_songs
UNION ALL
SELECT 'null_key', 'songs', count(*) FILTER (WHERE song_id IS NULL), 0, count(*) FILTER (WHERE song_id IS NULL) = 0 FROM t_songs
UNION ALL
SELECT 'duplicate_key', 'songs', count(*) - count(DISTINCT song_id) FILTER (WHERE song_id IS NOT NULL) - count(*) FILTER (WHERE song_id IS NULL), 0, count(*) - count(DISTINCT song_id) FILTER (WHERE song_id IS NOT NULL) - count(*) FILTER (WHERE song_id IS NULL) = 0 FROM t_songs
UNION ALL
SELECT 'not_empty' AS check, 'artists' AS table_name, count(*) AS observed, 1 AS expected, count(*) >= 1 AS passed FROM t_artists
UNION ALL
SELECT 'null_key', 'artists', count(*) FILTER (WHERE artist_id IS NULL), 0, count(*) FILTER (WHERE artist_id IS NULL) = 0 FROM t_artists
UNION ALL
SELECT 'duplicate_key', 'artists', count(*) - count(DISTINCT artist_id) FILTER (WHERE artist_id IS NOT NULL) - count(*) FILTER (WHERE artist_id IS NULL), 0, count(*) - count(DISTINCT artist_id) FILTER (WHERE artist_id IS NOT NULL) - count(*) FILTER (WHERE artist_id IS NULL) = 0 FROM t_artists
UNION ALL
SELECT 'not_empty' AS check, 'time' AS table_name, count(*) AS observed, 1 AS expected, count(*) >= 1 AS passed FROM t_time
UNION ALL
SELECT 'null_key', 'time', count(*) FILTER (WHERE start_time IS NULL), 0, count(*) FILTER (WHERE start_time IS NULL) = 0 FROM t_time
UNION ALL
SELECT 'duplicate_key', 'time', count(*) - count(DISTINCT start_time) FILTER (WHERE start_time IS NOT NULL) - count(*) FILTER (WHERE start_time IS NULL), 0, count(*) - count(DISTINCT start_time) FILTER (WHERE start_time IS NOT NULL) - count(*) FILTER (WHERE start_time IS NULL) = 0 FROM t_time
