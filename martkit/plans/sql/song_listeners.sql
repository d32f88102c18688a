-- The listeners of the most listened title (ties by title), in user-id order.
WITH t AS (
WITH src AS (
    SELECT *, CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS BIGINT) WHEN regexp_full_match(sessionId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(sessionId AS DOUBLE) = floor(TRY_CAST(sessionId AS DOUBLE)) AND abs(TRY_CAST(sessionId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(sessionId AS DOUBLE)) AS BIGINT) AS BIGINT) END AS session_id, CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) WHEN regexp_full_match(itemInSession, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(itemInSession AS DOUBLE) = floor(TRY_CAST(itemInSession AS DOUBLE)) AND abs(TRY_CAST(itemInSession AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(itemInSession AS DOUBLE)) AS BIGINT) AS INTEGER) END AS item_in_session,
           CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) WHEN regexp_full_match(userId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(userId AS DOUBLE) = floor(TRY_CAST(userId AS DOUBLE)) AND abs(TRY_CAST(userId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(userId AS DOUBLE)) AS BIGINT) AS INTEGER) END AS user_id
    FROM event_csv_rows
    WHERE artist IS NOT NULL AND artist <> ''
)
SELECT song AS song_title, user_id, firstName AS first_name, lastName AS last_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY song, user_id
                                 ORDER BY source_file COLLATE "C" DESC, line_no DESC) AS rn
    FROM src WHERE user_id IS NOT NULL
) WHERE rn = 1
),
top AS (
    SELECT song_title FROM t WHERE song_title IS NOT NULL
    GROUP BY song_title ORDER BY count(*) DESC, song_title COLLATE "C" LIMIT 1
)
SELECT t.user_id, t.first_name, t.last_name
FROM t JOIN top USING (song_title)
ORDER BY t.user_id
