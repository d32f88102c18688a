-- The lake fact, which the bucketed table must hold, without its generated key.
SELECT epoch_ms(p.ts) AS start_time, CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM activity_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong'
