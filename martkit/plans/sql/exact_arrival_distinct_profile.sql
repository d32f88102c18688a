-- Exact figures that the sketch estimates approximate.
SELECT 'cicid' AS column_name, CAST(count(DISTINCT cicid) AS DOUBLE) AS distinct_est, count(*) - count(cicid) AS nulls FROM arrivals
UNION ALL
SELECT 'i94yr' AS column_name, CAST(count(DISTINCT i94yr) AS DOUBLE) AS distinct_est, count(*) - count(i94yr) AS nulls FROM arrivals
UNION ALL
SELECT 'i94mon' AS column_name, CAST(count(DISTINCT i94mon) AS DOUBLE) AS distinct_est, count(*) - count(i94mon) AS nulls FROM arrivals
UNION ALL
SELECT 'i94cit' AS column_name, CAST(count(DISTINCT i94cit) AS DOUBLE) AS distinct_est, count(*) - count(i94cit) AS nulls FROM arrivals
UNION ALL
SELECT 'i94res' AS column_name, CAST(count(DISTINCT i94res) AS DOUBLE) AS distinct_est, count(*) - count(i94res) AS nulls FROM arrivals
UNION ALL
SELECT 'i94port' AS column_name, CAST(count(DISTINCT i94port) AS DOUBLE) AS distinct_est, count(*) - count(i94port) AS nulls FROM arrivals
UNION ALL
SELECT 'arrdate' AS column_name, CAST(count(DISTINCT arrdate) AS DOUBLE) AS distinct_est, count(*) - count(arrdate) AS nulls FROM arrivals
UNION ALL
SELECT 'i94mode' AS column_name, CAST(count(DISTINCT i94mode) AS DOUBLE) AS distinct_est, count(*) - count(i94mode) AS nulls FROM arrivals
UNION ALL
SELECT 'i94addr' AS column_name, CAST(count(DISTINCT i94addr) AS DOUBLE) AS distinct_est, count(*) - count(i94addr) AS nulls FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, CAST(count(DISTINCT depdate) AS DOUBLE) AS distinct_est, count(*) - count(depdate) AS nulls FROM arrivals
UNION ALL
SELECT 'i94bir' AS column_name, CAST(count(DISTINCT i94bir) AS DOUBLE) AS distinct_est, count(*) - count(i94bir) AS nulls FROM arrivals
UNION ALL
SELECT 'i94visa' AS column_name, CAST(count(DISTINCT i94visa) AS DOUBLE) AS distinct_est, count(*) - count(i94visa) AS nulls FROM arrivals
UNION ALL
SELECT 'count' AS column_name, CAST(count(DISTINCT count) AS DOUBLE) AS distinct_est, count(*) - count(count) AS nulls FROM arrivals
UNION ALL
SELECT 'dtadfile' AS column_name, CAST(count(DISTINCT dtadfile) AS DOUBLE) AS distinct_est, count(*) - count(dtadfile) AS nulls FROM arrivals
UNION ALL
SELECT 'visapost' AS column_name, CAST(count(DISTINCT visapost) AS DOUBLE) AS distinct_est, count(*) - count(visapost) AS nulls FROM arrivals
UNION ALL
SELECT 'occup' AS column_name, CAST(count(DISTINCT occup) AS DOUBLE) AS distinct_est, count(*) - count(occup) AS nulls FROM arrivals
UNION ALL
SELECT 'entdepa' AS column_name, CAST(count(DISTINCT entdepa) AS DOUBLE) AS distinct_est, count(*) - count(entdepa) AS nulls FROM arrivals
UNION ALL
SELECT 'entdepd' AS column_name, CAST(count(DISTINCT entdepd) AS DOUBLE) AS distinct_est, count(*) - count(entdepd) AS nulls FROM arrivals
UNION ALL
SELECT 'entdepu' AS column_name, CAST(count(DISTINCT entdepu) AS DOUBLE) AS distinct_est, count(*) - count(entdepu) AS nulls FROM arrivals
UNION ALL
SELECT 'matflag' AS column_name, CAST(count(DISTINCT matflag) AS DOUBLE) AS distinct_est, count(*) - count(matflag) AS nulls FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, CAST(count(DISTINCT biryear) AS DOUBLE) AS distinct_est, count(*) - count(biryear) AS nulls FROM arrivals
UNION ALL
SELECT 'dtaddto' AS column_name, CAST(count(DISTINCT dtaddto) AS DOUBLE) AS distinct_est, count(*) - count(dtaddto) AS nulls FROM arrivals
UNION ALL
SELECT 'gender' AS column_name, CAST(count(DISTINCT gender) AS DOUBLE) AS distinct_est, count(*) - count(gender) AS nulls FROM arrivals
UNION ALL
SELECT 'insnum' AS column_name, CAST(count(DISTINCT insnum) AS DOUBLE) AS distinct_est, count(*) - count(insnum) AS nulls FROM arrivals
UNION ALL
SELECT 'airline' AS column_name, CAST(count(DISTINCT airline) AS DOUBLE) AS distinct_est, count(*) - count(airline) AS nulls FROM arrivals
UNION ALL
SELECT 'admnum' AS column_name, CAST(count(DISTINCT admnum) AS DOUBLE) AS distinct_est, count(*) - count(admnum) AS nulls FROM arrivals
UNION ALL
SELECT 'fltno' AS column_name, CAST(count(DISTINCT fltno) AS DOUBLE) AS distinct_est, count(*) - count(fltno) AS nulls FROM arrivals
UNION ALL
SELECT 'visatype' AS column_name, CAST(count(DISTINCT visatype) AS DOUBLE) AS distinct_est, count(*) - count(visatype) AS nulls FROM arrivals
