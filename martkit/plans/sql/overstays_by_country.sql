-- Stays beyond the last permitted day, per country of citizenship.
WITH stays AS (
    SELECT trunc(i94cit)::INT AS country_code, depdate, try_strptime(dtaddto, '%m%d%Y')::DATE AS permitted,
           DATE '1960-01-01' + trunc(depdate)::INT AS gone
    FROM (SELECT DISTINCT * FROM arrivals) WHERE regexp_full_match(dtaddto, '[0-9]{8}')
)
SELECT country_code, any_value(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS country, count(*) AS stays, count(*) FILTER (gone > permitted) AS overstays,
       count(*) FILTER (depdate IS NULL) AS no_departure, avg(gone - permitted) FILTER (gone > permitted) AS avg_days_over
FROM stays LEFT JOIN code_labels ON code_list = 'country' AND code = country_code::VARCHAR
WHERE permitted IS NOT NULL GROUP BY country_code
