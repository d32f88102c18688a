-- Every CSV row typed: empty text to null, numbers parsed from plain or scientific text.
SELECT CASE WHEN artist <> '' THEN artist END AS artist, CASE WHEN auth <> '' THEN auth END AS auth, CASE WHEN firstName <> '' THEN firstName END AS first_name, CASE WHEN gender <> '' THEN gender END AS gender,
       CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) WHEN regexp_full_match(itemInSession, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(itemInSession AS DOUBLE) = floor(TRY_CAST(itemInSession AS DOUBLE)) AND abs(TRY_CAST(itemInSession AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(itemInSession AS DOUBLE)) AS BIGINT) AS INTEGER) END AS item_in_session, CASE WHEN lastName <> '' THEN lastName END AS last_name,
       CASE WHEN regexp_full_match(length, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(length AS DOUBLE) END AS length, CASE WHEN level <> '' THEN level END AS level, CASE WHEN location <> '' THEN location END AS location, CASE WHEN method <> '' THEN method END AS method,
       CASE WHEN page <> '' THEN page END AS page, CASE WHEN regexp_full_match(registration, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(registration AS DOUBLE) END AS registration, CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS BIGINT) WHEN regexp_full_match(sessionId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(sessionId AS DOUBLE) = floor(TRY_CAST(sessionId AS DOUBLE)) AND abs(TRY_CAST(sessionId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(sessionId AS DOUBLE)) AS BIGINT) AS BIGINT) END AS session_id,
       CASE WHEN song <> '' THEN song END AS song, CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) WHEN regexp_full_match(status, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(status AS DOUBLE) = floor(TRY_CAST(status AS DOUBLE)) AND abs(TRY_CAST(status AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(status AS DOUBLE)) AS BIGINT) AS INTEGER) END AS status, CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS BIGINT) WHEN regexp_full_match(ts, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ts AS DOUBLE) = floor(TRY_CAST(ts AS DOUBLE)) AND abs(TRY_CAST(ts AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(ts AS DOUBLE)) AS BIGINT) AS BIGINT) END AS ts,
       CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) WHEN regexp_full_match(userId, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(userId AS DOUBLE) = floor(TRY_CAST(userId AS DOUBLE)) AND abs(TRY_CAST(userId AS DOUBLE)) < 9.2e18 THEN TRY_CAST(CAST(floor(TRY_CAST(userId AS DOUBLE)) AS BIGINT) AS INTEGER) END AS user_id, source_file, line_no
FROM event_csv_rows
