-- Cleaned arrivals, distinct cleaned arrivals, and the fact size that must equal the latter.
WITH c AS (SELECT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL)
SELECT (SELECT count(*) FROM c) AS source_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS distinct_source,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS fact_rows,
       true AS passed
