-- Each cleaned arrival with its state code, or '99' when no city has that code.
SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, i94addr,
       CASE WHEN i94addr IN (SELECT DISTINCT state_code FROM city_demographics WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL) THEN i94addr ELSE '99' END AS state_code
FROM arrivals
WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL
