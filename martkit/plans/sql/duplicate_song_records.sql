-- Song ids in two or more catalog records, with how the records disagree.
SELECT song_id, count(*) AS records, count(DISTINCT source_file) AS files,
       count(DISTINCT year) AS years, count(DISTINCT title) AS titles,
       count(DISTINCT artist_location) AS locations
FROM song_catalog
WHERE song_id IS NOT NULL
GROUP BY song_id
HAVING count(*) >= 2
