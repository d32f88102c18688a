-- Existing users whose latest batch level differs.
WITH p AS (
    SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           ts, sessionId, itemInSession, log_file,
           TRY_CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS fdate
    FROM activity_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
),
tp AS (SELECT * FROM p WHERE coalesce(fdate < DATE '2025-02-15', false)),
bp AS (SELECT * FROM p WHERE NOT coalesce(fdate < DATE '2025-02-15', false)),
target_f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file COLLATE "C") AS rn FROM tp) WHERE rn = 1),
target_l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC, fdate ASC) AS rn FROM tp) WHERE rn = 1),
target AS (SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level FROM target_f f JOIN target_l l USING (user_id)),
batch_f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file COLLATE "C") AS rn FROM bp) WHERE rn = 1),
batch_l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC, fdate ASC) AS rn FROM bp) WHERE rn = 1),
batch AS (SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level FROM batch_f f JOIN batch_l l USING (user_id))
SELECT t.user_id, t.level AS old_level, l.level AS new_level
FROM target t JOIN batch_l l USING (user_id)
WHERE t.level <> l.level
