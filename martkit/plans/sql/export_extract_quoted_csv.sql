-- The event extract, which the quoted CSV round trip must reproduce.
SELECT artist, firstName AS first_name, gender, CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) WHEN regexp_full_match(itemInSession, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(itemInSession AS DOUBLE) = floor(TRY_CAST(itemInSession AS DOUBLE)) AND abs(TRY_CAST(itemInSession AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(itemInSession AS DOUBLE)) AS BIGINT) AS INTEGER) END AS item_in_session,
       lastName AS last_name, CASE WHEN regexp_full_match(length, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(length AS DOUBLE) END AS length, level, location,
       CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS BIGINT) WHEN regexp_full_match(sessionId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(sessionId AS DOUBLE) = floor(TRY_CAST(sessionId AS DOUBLE)) AND abs(TRY_CAST(sessionId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(sessionId AS DOUBLE)) AS BIGINT) AS BIGINT) END AS session_id, song, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) WHEN regexp_full_match(userId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(userId AS DOUBLE) = floor(TRY_CAST(userId AS DOUBLE)) AND abs(TRY_CAST(userId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(userId AS DOUBLE)) AS BIGINT) AS INTEGER) END AS user_id
FROM event_csv_rows
WHERE artist IS NOT NULL AND artist <> ''
