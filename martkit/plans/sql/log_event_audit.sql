-- Log lines breaking a rule, with the first rule broken.
WITH r AS (
    SELECT log_file, sessionId AS session_id, itemInSession AS item_in_session, ts,
           CASE
             WHEN ts IS NULL THEN 'missing_ts'
             WHEN coalesce(auth = 'Logged In', false)
                  AND NOT coalesce(regexp_full_match(userId, '[0-9]{1,10}') AND TRY_CAST(userId AS BIGINT) <= 2147483647, false)
               THEN 'bad_user_id'
             WHEN coalesce(page = 'NextSong', false)
                  AND (song IS NULL OR artist IS NULL OR length IS NULL OR NOT coalesce(length > 0, false))
               THEN 'incomplete_play'
             WHEN NOT coalesce(level IN ('free', 'paid'), false) THEN 'bad_level'
             WHEN coalesce(TRY_CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) > CAST(epoch_ms(ts) AS DATE), false)
               THEN 'late'
           END AS reason
    FROM activity_log
)
SELECT * FROM r WHERE reason IS NOT NULL
