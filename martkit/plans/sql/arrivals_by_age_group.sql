-- Arrivals per month, visa category and age band.
SELECT date_trunc('month', DATE '1960-01-01' + trunc(arrdate)::INT)::DATE AS month,
       CASE trunc(i94visa) WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE 'other' END AS visa,
       CASE WHEN trunc(i94bir) >= 0 THEN (floor(i94bir / 10) * 10)::INT END AS age_from, count(*) AS arrivals
FROM (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL) GROUP BY ALL
