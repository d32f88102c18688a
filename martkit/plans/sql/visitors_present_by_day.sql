-- Every visit spread over all its days, then counted.
WITH stays AS (
    SELECT CASE WHEN i94addr IN (SELECT state_code FROM city_demographics WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL)
                THEN i94addr ELSE '99' END AS state_code, trunc(arrdate)::INT AS came, trunc(depdate)::INT AS gone
    FROM (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL)
    WHERE trunc(depdate) >= trunc(arrdate)
), days AS (SELECT state_code, came, gone, unnest(range(came, gone + 1)) AS d FROM stays)
SELECT (DATE '1960-01-01' + d::INT) AS day, state_code, count(*) AS present, count(*) FILTER (d = came) AS arrived, count(*) FILTER (d = gone) AS departed
FROM days GROUP BY ALL
