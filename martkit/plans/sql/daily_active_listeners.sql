-- Per UTC day and level: distinct listeners and plays, one line per event.
WITH plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) AS rn
        FROM activity_log
        WHERE page = 'NextSong' AND ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, level,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) AS plays
FROM plays
GROUP BY 1, 2
