WITH plays AS (
    SELECT *, try_cast(userId AS INT) AS user_id FROM activity_log WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file) = 1
), known AS (
    SELECT * FROM plays WHERE regexp_full_match(userId, '[0-9]+') AND user_id IS NOT NULL
), users AS (
    SELECT user_id, arg_min(struct_pack(v := gender), (ts, sessionId, itemInSession)).v AS gender,
        arg_max(struct_pack(v := level), (ts, sessionId, itemInSession)).v AS current_level
    FROM known GROUP BY user_id
)
SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, u.gender, current_level, count(*) AS plays,
    count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) / 3600 AS hours
FROM known JOIN users u USING (user_id) GROUP BY ALL
