-- Exact distinct non-null values and nulls of each arrivals column.
SELECT 'cicid' AS column_name, count(DISTINCT cicid) AS distinct_values, count(*) - count(cicid) AS nulls FROM arrivals
UNION ALL
SELECT 'i94yr' AS column_name, count(DISTINCT i94yr) AS distinct_values, count(*) - count(i94yr) AS nulls FROM arrivals
UNION ALL
SELECT 'i94mon' AS column_name, count(DISTINCT i94mon) AS distinct_values, count(*) - count(i94mon) AS nulls FROM arrivals
UNION ALL
SELECT 'i94cit' AS column_name, count(DISTINCT i94cit) AS distinct_values, count(*) - count(i94cit) AS nulls FROM arrivals
UNION ALL
SELECT 'i94res' AS column_name, count(DISTINCT i94res) AS distinct_values, count(*) - count(i94res) AS nulls FROM arrivals
UNION ALL
SELECT 'i94port' AS column_name, count(DISTINCT i94port) AS distinct_values, count(*) - count(i94port) AS nulls FROM arrivals
UNION ALL
SELECT 'arrdate' AS column_name, count(DISTINCT arrdate) AS distinct_values, count(*) - count(arrdate) AS nulls FROM arrivals
UNION ALL
SELECT 'i94mode' AS column_name, count(DISTINCT i94mode) AS distinct_values, count(*) - count(i94mode) AS nulls FROM arrivals
UNION ALL
SELECT 'i94addr' AS column_name, count(DISTINCT i94addr) AS distinct_values, count(*) - count(i94addr) AS nulls FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, count(DISTINCT depdate) AS distinct_values, count(*) - count(depdate) AS nulls FROM arrivals
UNION ALL
SELECT 'i94bir' AS column_name, count(DISTINCT i94bir) AS distinct_values, count(*) - count(i94bir) AS nulls FROM arrivals
UNION ALL
SELECT 'i94visa' AS column_name, count(DISTINCT i94visa) AS distinct_values, count(*) - count(i94visa) AS nulls FROM arrivals
UNION ALL
SELECT 'count' AS column_name, count(DISTINCT count) AS distinct_values, count(*) - count(count) AS nulls FROM arrivals
UNION ALL
SELECT 'dtadfile' AS column_name, count(DISTINCT dtadfile) AS distinct_values, count(*) - count(dtadfile) AS nulls FROM arrivals
UNION ALL
SELECT 'visapost' AS column_name, count(DISTINCT visapost) AS distinct_values, count(*) - count(visapost) AS nulls FROM arrivals
UNION ALL
SELECT 'occup' AS column_name, count(DISTINCT occup) AS distinct_values, count(*) - count(occup) AS nulls FROM arrivals
UNION ALL
SELECT 'entdepa' AS column_name, count(DISTINCT entdepa) AS distinct_values, count(*) - count(entdepa) AS nulls FROM arrivals
UNION ALL
SELECT 'entdepd' AS column_name, count(DISTINCT entdepd) AS distinct_values, count(*) - count(entdepd) AS nulls FROM arrivals
UNION ALL
SELECT 'entdepu' AS column_name, count(DISTINCT entdepu) AS distinct_values, count(*) - count(entdepu) AS nulls FROM arrivals
UNION ALL
SELECT 'matflag' AS column_name, count(DISTINCT matflag) AS distinct_values, count(*) - count(matflag) AS nulls FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, count(DISTINCT biryear) AS distinct_values, count(*) - count(biryear) AS nulls FROM arrivals
UNION ALL
SELECT 'dtaddto' AS column_name, count(DISTINCT dtaddto) AS distinct_values, count(*) - count(dtaddto) AS nulls FROM arrivals
UNION ALL
SELECT 'gender' AS column_name, count(DISTINCT gender) AS distinct_values, count(*) - count(gender) AS nulls FROM arrivals
UNION ALL
SELECT 'insnum' AS column_name, count(DISTINCT insnum) AS distinct_values, count(*) - count(insnum) AS nulls FROM arrivals
UNION ALL
SELECT 'airline' AS column_name, count(DISTINCT airline) AS distinct_values, count(*) - count(airline) AS nulls FROM arrivals
UNION ALL
SELECT 'admnum' AS column_name, count(DISTINCT admnum) AS distinct_values, count(*) - count(admnum) AS nulls FROM arrivals
UNION ALL
SELECT 'fltno' AS column_name, count(DISTINCT fltno) AS distinct_values, count(*) - count(fltno) AS nulls FROM arrivals
UNION ALL
SELECT 'visatype' AS column_name, count(DISTINCT visatype) AS distinct_values, count(*) - count(visatype) AS nulls FROM arrivals
