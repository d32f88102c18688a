WITH lines AS (
    SELECT sessionId, itemInSession, ts, song, artist FROM activity_log WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) = 1
), pairs AS (
    SELECT sessionId, song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
    FROM lines WHERE song IS NOT NULL AND artist IS NOT NULL
    WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession, ts)
)
SELECT song, artist, next_song, next_artist, count(*) AS times, count(DISTINCT sessionId) AS sessions
FROM pairs WHERE next_song IS NOT NULL GROUP BY ALL
