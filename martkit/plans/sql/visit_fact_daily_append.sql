WITH known AS (
    SELECT DISTINCT state_code FROM city_demographics
    WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL
), visits AS (
    SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL
), daily AS (
    SELECT dtadfile AS added_on, coalesce(k.state_code, '99') AS state_code, count(*) AS new_visits
    FROM visits LEFT JOIN known k ON k.state_code = i94addr
    GROUP BY ALL
)
SELECT *, sum(new_visits) OVER (PARTITION BY state_code ORDER BY added_on)::BIGINT AS visits_to_date FROM daily
