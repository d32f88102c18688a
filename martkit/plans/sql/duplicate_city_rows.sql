-- City keys on several rows, at race and city level.
WITH full_rows AS (
    SELECT city, state, race, count(*) AS n FROM city_demographics
    GROUP BY city, state, median_age, male_population, female_population, total_population, number_of_veterans, foreign_born, average_household_size, state_code, race, race_count
),
race_level AS (
    SELECT 'race' AS level, city, state, race, sum(n) AS rows, sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS identical
    FROM full_rows GROUP BY city, state, race HAVING sum(n) >= 2
),
city_level AS (
    SELECT 'city' AS level, city, state, CAST(NULL AS VARCHAR) AS race, sum(n) AS rows,
           sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS identical
    FROM full_rows GROUP BY city, state HAVING sum(n) >= 2
)
SELECT level, city, state, race, CAST(rows AS BIGINT) AS rows, CAST(identical AS BIGINT) AS identical FROM race_level
UNION ALL
SELECT level, city, state, race, CAST(rows AS BIGINT), CAST(identical AS BIGINT) FROM city_level
