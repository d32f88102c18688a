-- Distinct arrival records and visitors per port and travel mode.
WITH rows AS (SELECT DISTINCT * FROM arrivals)
SELECT i94port, CASE TRY_CAST(trunc(i94mode) AS INTEGER) WHEN 1 THEN 'AIR' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' ELSE 'other' END AS mode, count(*) AS arrivals, count(DISTINCT cicid) AS visitors
FROM rows GROUP BY 1, 2
