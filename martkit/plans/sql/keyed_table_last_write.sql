-- All rows keyed by (session, item), each insert replacing the earlier row.
WITH src AS (
    SELECT CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS BIGINT) WHEN regexp_full_match(sessionId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(sessionId AS DOUBLE) = floor(TRY_CAST(sessionId AS DOUBLE)) AND abs(TRY_CAST(sessionId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(sessionId AS DOUBLE)) AS BIGINT) AS BIGINT) END AS session_id, CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) WHEN regexp_full_match(itemInSession, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(itemInSession AS DOUBLE) = floor(TRY_CAST(itemInSession AS DOUBLE)) AND abs(TRY_CAST(itemInSession AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(itemInSession AS DOUBLE)) AS BIGINT) AS INTEGER) END AS item_in_session,
           CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) WHEN regexp_full_match(userId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(userId AS DOUBLE) = floor(TRY_CAST(userId AS DOUBLE)) AND abs(TRY_CAST(userId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(userId AS DOUBLE)) AS BIGINT) AS INTEGER) END AS user_id, level, page, song, CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS BIGINT) WHEN regexp_full_match(ts, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ts AS DOUBLE) = floor(TRY_CAST(ts AS DOUBLE)) AND abs(TRY_CAST(ts AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(ts AS DOUBLE)) AS BIGINT) AS BIGINT) END AS ts, source_file, line_no
    FROM event_csv_rows
)
SELECT session_id, item_in_session, user_id, level, page, song, ts, source_file, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
                                 ORDER BY source_file COLLATE "C" DESC, line_no DESC) AS rn
    FROM src WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
) WHERE rn = 1
