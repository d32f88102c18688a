-- Exact figures that the estimates approximate: play lines and distinct listeners per UTC day and level.
SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, count(*) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS DOUBLE) AS listeners_est
FROM activity_log
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
