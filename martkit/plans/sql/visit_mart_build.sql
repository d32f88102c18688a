-- The visit fact without its generated key: one row per distinct cleaned arrival.
WITH rows AS (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL),
fact AS (
    SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS visitor_id, (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS date,
           CAST(month((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) AS INTEGER) AS month, CAST(year((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) AS INTEGER) AS year,
           TRY_CAST(trunc(i94mode) AS INTEGER) AS mode_code, TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code, matflag AS match_flag,
           CASE WHEN i94addr IN (SELECT DISTINCT state_code FROM city_demographics WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL) THEN i94addr ELSE '99' END AS state_code
    FROM rows
)
SELECT * FROM fact
