-- Distinct visitor attributes of cleaned arrivals, mode and visa decoded.
SELECT DISTINCT TRY_CAST(trunc(cicid) AS INTEGER) AS visitor_id, TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
       (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS arrival_date, CASE TRY_CAST(trunc(i94mode) AS INTEGER) WHEN 1 THEN 'AIR' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' ELSE 'other' END AS mode, (DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER)) AS departure_date,
       TRY_CAST(trunc(i94bir) AS INTEGER) AS age, CASE TRY_CAST(trunc(i94visa) AS INTEGER) WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE 'other' END AS visa, dtadfile AS create_dt, visapost AS visa_post,
       TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year, gender, airline, visatype AS visa_type
FROM arrivals
WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL
