-- Distinct arrival dates of cleaned arrivals with calendar parts.
WITH d AS (
    SELECT DISTINCT (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS date FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL AND arrdate IS NOT NULL
)
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday
FROM d WHERE date IS NOT NULL
