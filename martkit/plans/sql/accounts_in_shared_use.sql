-- Sessions of a user compared with each other, and with every stretch between two starts or ends.
WITH sessions AS (
    SELECT try_cast(userId AS INT) AS user_id, sessionId, min(ts) AS a, max(ts) AS b FROM activity_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND try_cast(userId AS INT) IS NOT NULL GROUP BY ALL
), moments AS (SELECT user_id, a AS t FROM sessions UNION SELECT user_id, b FROM sessions),
stretches AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM moments),
running AS (
    SELECT user_id, t, u, count(*) AS at_once, count(*) FILTER (b >= u) AS through
    FROM stretches JOIN sessions USING (user_id) WHERE a <= t AND b >= t GROUP BY ALL
), most AS (
    SELECT user_id, max(at_once) AS most_at_once, coalesce(sum(u - t) FILTER (through >= 2), 0)::BIGINT AS shared_ms FROM running GROUP BY ALL
), counts AS (
    SELECT user_id, count(*) AS sessions, count(*) FILTER (EXISTS (
        SELECT 1 FROM sessions o WHERE o.user_id = s.user_id AND o.sessionId <> s.sessionId AND o.a <= s.b AND o.b >= s.a)) AS overlapping
    FROM sessions s GROUP BY ALL
)
SELECT * FROM counts JOIN most USING (user_id) WHERE most_at_once >= 2
