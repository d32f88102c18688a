-- Plays and listeners per month and location.
WITH plays AS (
    SELECT * FROM activity_log WHERE page = 'NextSong' QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) = 1
)
SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, CASE WHEN regexp_matches(location, '[^ \t\n\r]') THEN location END AS location,
       count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners
FROM plays GROUP BY ALL
