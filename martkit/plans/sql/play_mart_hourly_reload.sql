-- Hourly-reload fact: staged plays left-joined on title, artist and rounded duration, MD5 key.
WITH ev AS (SELECT CASE WHEN regexp_full_match(CASE WHEN strlen(artist) <= 256 THEN artist ELSE coalesce(try(decode(encode(artist)[1:256])), try(decode(encode(artist)[1:255])), try(decode(encode(artist)[1:254])), try(decode(encode(artist)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(artist) <= 256 THEN artist ELSE coalesce(try(decode(encode(artist)[1:256])), try(decode(encode(artist)[1:255])), try(decode(encode(artist)[1:254])), try(decode(encode(artist)[1:253]))) END END AS artist, CASE WHEN regexp_full_match(CASE WHEN strlen(auth) <= 256 THEN auth ELSE coalesce(try(decode(encode(auth)[1:256])), try(decode(encode(auth)[1:255])), try(decode(encode(auth)[1:254])), try(decode(encode(auth)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(auth) <= 256 THEN auth ELSE coalesce(try(decode(encode(auth)[1:256])), try(decode(encode(auth)[1:255])), try(decode(encode(auth)[1:254])), try(decode(encode(auth)[1:253]))) END END AS auth, CASE WHEN regexp_full_match(CASE WHEN strlen(firstName) <= 256 THEN firstName ELSE coalesce(try(decode(encode(firstName)[1:256])), try(decode(encode(firstName)[1:255])), try(decode(encode(firstName)[1:254])), try(decode(encode(firstName)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(firstName) <= 256 THEN firstName ELSE coalesce(try(decode(encode(firstName)[1:256])), try(decode(encode(firstName)[1:255])), try(decode(encode(firstName)[1:254])), try(decode(encode(firstName)[1:253]))) END END AS firstName, CASE WHEN regexp_full_match(CASE WHEN strlen(gender) <= 256 THEN gender ELSE coalesce(try(decode(encode(gender)[1:256])), try(decode(encode(gender)[1:255])), try(decode(encode(gender)[1:254])), try(decode(encode(gender)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(gender) <= 256 THEN gender ELSE coalesce(try(decode(encode(gender)[1:256])), try(decode(encode(gender)[1:255])), try(decode(encode(gender)[1:254])), try(decode(encode(gender)[1:253]))) END END AS gender, itemInSession, CASE WHEN regexp_full_match(CASE WHEN strlen(lastName) <= 256 THEN lastName ELSE coalesce(try(decode(encode(lastName)[1:256])), try(decode(encode(lastName)[1:255])), try(decode(encode(lastName)[1:254])), try(decode(encode(lastName)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(lastName) <= 256 THEN lastName ELSE coalesce(try(decode(encode(lastName)[1:256])), try(decode(encode(lastName)[1:255])), try(decode(encode(lastName)[1:254])), try(decode(encode(lastName)[1:253]))) END END AS lastName, length, CASE WHEN regexp_full_match(CASE WHEN strlen(level) <= 256 THEN level ELSE coalesce(try(decode(encode(level)[1:256])), try(decode(encode(level)[1:255])), try(decode(encode(level)[1:254])), try(decode(encode(level)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(level) <= 256 THEN level ELSE coalesce(try(decode(encode(level)[1:256])), try(decode(encode(level)[1:255])), try(decode(encode(level)[1:254])), try(decode(encode(level)[1:253]))) END END AS level, CASE WHEN regexp_full_match(CASE WHEN strlen(location) <= 256 THEN location ELSE coalesce(try(decode(encode(location)[1:256])), try(decode(encode(location)[1:255])), try(decode(encode(location)[1:254])), try(decode(encode(location)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(location) <= 256 THEN location ELSE coalesce(try(decode(encode(location)[1:256])), try(decode(encode(location)[1:255])), try(decode(encode(location)[1:254])), try(decode(encode(location)[1:253]))) END END AS location, CASE WHEN regexp_full_match(CASE WHEN strlen(method) <= 256 THEN method ELSE coalesce(try(decode(encode(method)[1:256])), try(decode(encode(method)[1:255])), try(decode(encode(method)[1:254])), try(decode(encode(method)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(method) <= 256 THEN method ELSE coalesce(try(decode(encode(method)[1:256])), try(decode(encode(method)[1:255])), try(decode(encode(method)[1:254])), try(decode(encode(method)[1:253]))) END END AS method, CASE WHEN regexp_full_match(CASE WHEN strlen(page) <= 256 THEN page ELSE coalesce(try(decode(encode(page)[1:256])), try(decode(encode(page)[1:255])), try(decode(encode(page)[1:254])), try(decode(encode(page)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(page) <= 256 THEN page ELSE coalesce(try(decode(encode(page)[1:256])), try(decode(encode(page)[1:255])), try(decode(encode(page)[1:254])), try(decode(encode(page)[1:253]))) END END AS page, registration, sessionId, CASE WHEN regexp_full_match(CASE WHEN strlen(song) <= 256 THEN song ELSE coalesce(try(decode(encode(song)[1:256])), try(decode(encode(song)[1:255])), try(decode(encode(song)[1:254])), try(decode(encode(song)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(song) <= 256 THEN song ELSE coalesce(try(decode(encode(song)[1:256])), try(decode(encode(song)[1:255])), try(decode(encode(song)[1:254])), try(decode(encode(song)[1:253]))) END END AS song, status, ts, CASE WHEN regexp_full_match(CASE WHEN strlen(userAgent) <= 256 THEN userAgent ELSE coalesce(try(decode(encode(userAgent)[1:256])), try(decode(encode(userAgent)[1:255])), try(decode(encode(userAgent)[1:254])), try(decode(encode(userAgent)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(userAgent) <= 256 THEN userAgent ELSE coalesce(try(decode(encode(userAgent)[1:256])), try(decode(encode(userAgent)[1:255])), try(decode(encode(userAgent)[1:254])), try(decode(encode(userAgent)[1:253]))) END END AS userAgent, CASE WHEN regexp_full_match(CASE WHEN strlen(userId) <= 256 THEN userId ELSE coalesce(try(decode(encode(userId)[1:256])), try(decode(encode(userId)[1:255])), try(decode(encode(userId)[1:254])), try(decode(encode(userId)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(userId) <= 256 THEN userId ELSE coalesce(try(decode(encode(userId)[1:256])), try(decode(encode(userId)[1:255])), try(decode(encode(userId)[1:254])), try(decode(encode(userId)[1:253]))) END END AS userId, CASE WHEN regexp_full_match(CASE WHEN strlen(log_file) <= 256 THEN log_file ELSE coalesce(try(decode(encode(log_file)[1:256])), try(decode(encode(log_file)[1:255])), try(decode(encode(log_file)[1:254])), try(decode(encode(log_file)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(log_file) <= 256 THEN log_file ELSE coalesce(try(decode(encode(log_file)[1:256])), try(decode(encode(log_file)[1:255])), try(decode(encode(log_file)[1:254])), try(decode(encode(log_file)[1:253]))) END END AS log_file FROM activity_log),
cat AS (SELECT CASE WHEN regexp_full_match(CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE coalesce(try(decode(encode(song_id)[1:256])), try(decode(encode(song_id)[1:255])), try(decode(encode(song_id)[1:254])), try(decode(encode(song_id)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE coalesce(try(decode(encode(song_id)[1:256])), try(decode(encode(song_id)[1:255])), try(decode(encode(song_id)[1:254])), try(decode(encode(song_id)[1:253]))) END END AS song_id, num_songs, CASE WHEN regexp_full_match(CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE coalesce(try(decode(encode(artist_id)[1:256])), try(decode(encode(artist_id)[1:255])), try(decode(encode(artist_id)[1:254])), try(decode(encode(artist_id)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE coalesce(try(decode(encode(artist_id)[1:256])), try(decode(encode(artist_id)[1:255])), try(decode(encode(artist_id)[1:254])), try(decode(encode(artist_id)[1:253]))) END END AS artist_id, artist_latitude, artist_longitude, CASE WHEN regexp_full_match(CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE coalesce(try(decode(encode(artist_location)[1:256])), try(decode(encode(artist_location)[1:255])), try(decode(encode(artist_location)[1:254])), try(decode(encode(artist_location)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE coalesce(try(decode(encode(artist_location)[1:256])), try(decode(encode(artist_location)[1:255])), try(decode(encode(artist_location)[1:254])), try(decode(encode(artist_location)[1:253]))) END END AS artist_location, CASE WHEN regexp_full_match(CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE coalesce(try(decode(encode(artist_name)[1:256])), try(decode(encode(artist_name)[1:255])), try(decode(encode(artist_name)[1:254])), try(decode(encode(artist_name)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE coalesce(try(decode(encode(artist_name)[1:256])), try(decode(encode(artist_name)[1:255])), try(decode(encode(artist_name)[1:254])), try(decode(encode(artist_name)[1:253]))) END END AS artist_name, CASE WHEN regexp_full_match(CASE WHEN strlen(title) <= 256 THEN title ELSE coalesce(try(decode(encode(title)[1:256])), try(decode(encode(title)[1:255])), try(decode(encode(title)[1:254])), try(decode(encode(title)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(title) <= 256 THEN title ELSE coalesce(try(decode(encode(title)[1:256])), try(decode(encode(title)[1:255])), try(decode(encode(title)[1:254])), try(decode(encode(title)[1:253]))) END END AS title, duration, year, CASE WHEN regexp_full_match(CASE WHEN strlen(source_file) <= 256 THEN source_file ELSE coalesce(try(decode(encode(source_file)[1:256])), try(decode(encode(source_file)[1:255])), try(decode(encode(source_file)[1:254])), try(decode(encode(source_file)[1:253]))) END, '[ \t\n\r]*') THEN NULL ELSE CASE WHEN strlen(source_file) <= 256 THEN source_file ELSE coalesce(try(decode(encode(source_file)[1:256])), try(decode(encode(source_file)[1:255])), try(decode(encode(source_file)[1:254])), try(decode(encode(source_file)[1:253]))) END END AS source_file FROM song_catalog),
p AS (SELECT *, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS st FROM ev WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.st AS start_time, CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN cat c ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
