-- Users with several rows in the user-and-level dimension.
WITH u AS (
    SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM activity_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
)
SELECT user_id, count(*) AS rows, count(DISTINCT level) AS levels,
       count(DISTINCT struct_pack(f := first_name, l := last_name)) AS names
FROM u
GROUP BY user_id
HAVING count(*) >= 2
