-- Distinct air visitors per visitor mode label, ISO week and state name.
WITH rows AS (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL),
fact AS (
    SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS visitor_id, (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS date,
           CAST(month((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) AS INTEGER) AS month, CAST(year((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) AS INTEGER) AS year,
           TRY_CAST(trunc(i94mode) AS INTEGER) AS mode_code, TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code, matflag AS match_flag,
           CASE WHEN i94addr IN (SELECT DISTINCT state_code FROM city_demographics WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL) THEN i94addr ELSE '99' END AS state_code
    FROM rows
),
visitors AS (
    SELECT DISTINCT TRY_CAST(trunc(cicid) AS INTEGER) AS visitor_id, CASE TRY_CAST(trunc(i94mode) AS INTEGER) WHEN 1 THEN 'AIR' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' ELSE 'other' END AS mode FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL
),
dates AS (
    SELECT DISTINCT (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS date FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL AND arrdate IS NOT NULL
),
states AS (
    SELECT DISTINCT state_code, state FROM city_demographics
    WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL
)
SELECT v.mode, CAST(weekofyear(d.date) AS INTEGER) AS week, s.state, count(DISTINCT f.visitor_id) AS visitors
FROM fact f
JOIN visitors v ON f.visitor_id = v.visitor_id
JOIN dates d ON f.date = d.date
JOIN states s ON f.state_code = s.state_code
WHERE f.mode_code = 1
GROUP BY 1, 2, 3
