WITH lines AS (
    SELECT song, artist, length FROM activity_log WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) = 1
), played AS (
    SELECT song, artist, length, count(*) AS plays FROM lines
    WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL
), unmatched AS (
    SELECT * FROM played p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)
)
SELECT song, artist, length, plays, song_id, abs(duration - length) AS duration_gap
FROM unmatched JOIN song_catalog ON trim(title, ' ') = trim(song, ' ') AND trim(artist_name, ' ') = trim(artist, ' ')
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(duration - length), song_id) = 1
