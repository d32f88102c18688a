-- Rows staged from each raw source.
SELECT 'activity_log' AS table_name, count(*) AS rows FROM activity_log
UNION ALL
SELECT 'song_catalog' AS table_name, count(*) AS rows FROM song_catalog
UNION ALL
SELECT 'event_csv_rows' AS table_name, count(*) AS rows FROM event_csv_rows
UNION ALL
SELECT 'arrivals' AS table_name, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'city_demographics' AS table_name, count(*) AS rows FROM city_demographics
UNION ALL
SELECT 'code_labels' AS table_name, count(*) AS rows FROM code_labels
