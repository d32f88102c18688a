-- City demographics with city, state and code present, model column names.
SELECT city, state, median_age, male_population, female_population, total_population,
       number_of_veterans AS total_veterans, foreign_born, average_household_size, state_code, race,
       race_count AS count
FROM city_demographics
WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL
