-- Plays and listeners by weekday (1 = Sunday), UTC hour and level.
WITH plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) AS rn
        FROM activity_log
        WHERE page = 'NextSong' AND ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       level,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM plays
GROUP BY 1, 2, 3
