-- One row per artist id: location from the last record by (source_file, song_id),
-- name and coordinates from the first.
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
