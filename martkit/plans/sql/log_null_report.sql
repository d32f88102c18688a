-- Nulls, blank texts and nulls among plays of each log column.
SELECT 'artist' AS column_name, count(*) - count(artist) AS nulls, count(*) FILTER (WHERE regexp_full_match(artist, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE artist IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'auth' AS column_name, count(*) - count(auth) AS nulls, count(*) FILTER (WHERE regexp_full_match(auth, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE auth IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'firstName' AS column_name, count(*) - count(firstName) AS nulls, count(*) FILTER (WHERE regexp_full_match(firstName, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE firstName IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'gender' AS column_name, count(*) - count(gender) AS nulls, count(*) FILTER (WHERE regexp_full_match(gender, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE gender IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'itemInSession' AS column_name, count(*) - count(itemInSession) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE itemInSession IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'lastName' AS column_name, count(*) - count(lastName) AS nulls, count(*) FILTER (WHERE regexp_full_match(lastName, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE lastName IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'length' AS column_name, count(*) - count(length) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE length IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'level' AS column_name, count(*) - count(level) AS nulls, count(*) FILTER (WHERE regexp_full_match(level, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE level IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'location' AS column_name, count(*) - count(location) AS nulls, count(*) FILTER (WHERE regexp_full_match(location, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE location IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'method' AS column_name, count(*) - count(method) AS nulls, count(*) FILTER (WHERE regexp_full_match(method, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE method IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'page' AS column_name, count(*) - count(page) AS nulls, count(*) FILTER (WHERE regexp_full_match(page, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE page IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'registration' AS column_name, count(*) - count(registration) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE registration IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'sessionId' AS column_name, count(*) - count(sessionId) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE sessionId IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'song' AS column_name, count(*) - count(song) AS nulls, count(*) FILTER (WHERE regexp_full_match(song, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE song IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'status' AS column_name, count(*) - count(status) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE status IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'ts' AS column_name, count(*) - count(ts) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE ts IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'userAgent' AS column_name, count(*) - count(userAgent) AS nulls, count(*) FILTER (WHERE regexp_full_match(userAgent, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE userAgent IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'userId' AS column_name, count(*) - count(userId) AS nulls, count(*) FILTER (WHERE regexp_full_match(userId, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE userId IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
UNION ALL
SELECT 'log_file' AS column_name, count(*) - count(log_file) AS nulls, count(*) FILTER (WHERE regexp_full_match(log_file, '[ \t\n\r]*')) AS blanks, count(*) FILTER (WHERE log_file IS NULL AND page = 'NextSong') AS play_nulls FROM activity_log
