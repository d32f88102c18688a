-- Played (song, artist) pairs missing from the catalog, with plays and listeners.
WITH plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) AS rn
        FROM activity_log
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    ) WHERE rn = 1
)
SELECT song, artist, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist
