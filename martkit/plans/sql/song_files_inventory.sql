-- One row per song file: records, distinct songs, declared count, re-delivery flag.
WITH multi AS (
    SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL
    GROUP BY song_id HAVING count(DISTINCT source_file) > 1
)
SELECT source_file, count(*) AS records, count(DISTINCT song_id) AS distinct_songs,
       max(num_songs) AS declared,
       bool_or(song_id IN (SELECT song_id FROM multi)) AS redelivered
FROM song_catalog
GROUP BY source_file
