-- Distinct visitors per arrival month and country of citizenship.
WITH rows AS (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL),
countries AS (SELECT code, regexp_replace(label, '^\s+|\s+$', '', 'g') AS country FROM code_labels WHERE code_list = 'country')
SELECT CAST(date_trunc('month', (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) AS DATE) AS month, TRY_CAST(trunc(i94cit) AS INTEGER) AS country_code, c.country,
       count(DISTINCT r.cicid) AS visits
FROM rows r LEFT JOIN countries c ON CASE WHEN r.i94cit = trunc(r.i94cit) THEN CAST(CAST(r.i94cit AS BIGINT) AS VARCHAR) END = c.code
GROUP BY 1, 2, 3
