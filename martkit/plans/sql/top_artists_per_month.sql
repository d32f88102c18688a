-- The ten most played artists of each UTC month, over one row per play with its exact catalog match.
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file COLLATE "C") AS rn
        FROM activity_log WHERE page = 'NextSong'
    ) WHERE rn = 1
),
best AS (
    SELECT title, artist_name, duration, min(struct_pack(s := song_id, a := artist_id)) AS m
    FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL
),
fact AS (
    SELECT epoch_ms(p.ts) AS start_time,
           CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
           b.m.a AS artist_id
    FROM p JOIN best b ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
),
counts AS (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, artist_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM fact WHERE artist_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id COLLATE "C") AS rank FROM counts
),
names AS (
    SELECT artist_id, artist_name FROM (
        SELECT artist_id, artist_name,
               row_number() OVER (PARTITION BY artist_id ORDER BY source_file COLLATE "C", song_id COLLATE "C") AS rn
        FROM song_catalog WHERE artist_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT r.month, CAST(r.rank AS INTEGER) AS rank, r.artist_id, n.artist_name, r.plays, r.listeners
FROM ranked r LEFT JOIN names n USING (artist_id)
WHERE r.rank <= 10
