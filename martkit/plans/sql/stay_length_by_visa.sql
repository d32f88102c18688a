-- Stays in whole days by visa category.
WITH rows AS (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL),
stays AS (
    SELECT CASE TRY_CAST(trunc(i94visa) AS INTEGER) WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE 'other' END AS visa, CAST(trunc(depdate) AS BIGINT) - CAST(trunc(arrdate) AS BIGINT) AS stay
    FROM rows WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
)
SELECT visa, count(*) AS stays, avg(stay) AS avg_days, CAST(max(stay) AS INTEGER) AS max_days
FROM stays GROUP BY visa
