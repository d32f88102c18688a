-- The five most played (song, artist) pairs of each UTC day.
WITH plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) AS rn
        FROM activity_log
        WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
    ) WHERE rn = 1
),
counts AS (
    SELECT CAST(epoch_ms(ts) AS DATE) AS day, song, artist, count(*) AS plays
    FROM plays GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song COLLATE "C", artist COLLATE "C") AS rank
    FROM counts
)
SELECT day, CAST(rank AS INTEGER) AS rank, song, artist, plays
FROM ranked WHERE rank <= 5
