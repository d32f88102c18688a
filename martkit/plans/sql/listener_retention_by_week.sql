WITH active AS (
    SELECT DISTINCT userId, date_trunc('week', make_timestamp(ts * 1000))::DATE AS week
    FROM activity_log WHERE page = 'NextSong' AND userId <> ''
), firsts AS (
    SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM active a JOIN firsts USING (userId) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
