-- Distinct (state, state code, city) of cleaned city rows, without the generated id.
SELECT DISTINCT state, state_code, city FROM city_demographics
WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL
