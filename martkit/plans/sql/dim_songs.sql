-- One row per song id: year from the last record by source file, the rest from the first.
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
