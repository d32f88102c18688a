-- Cleaned arrivals per reported state code.
SELECT i94addr, count(*) AS arrivals FROM arrivals WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL GROUP BY i94addr
