-- Each dictionary field of the arrivals: types, presence and values the model cannot convert.
SELECT 'cicid' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(cicid)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(cicid))) END AS actual_type, count(*) FILTER (WHERE cicid IS NOT NULL AND (cicid <> trunc(cicid) OR cicid > 2147483647 OR cicid < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94yr' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94yr)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94yr))) END AS actual_type, count(*) FILTER (WHERE i94yr IS NOT NULL AND (i94yr <> trunc(i94yr) OR i94yr > 2147483647 OR i94yr < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94mon' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94mon)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94mon))) END AS actual_type, count(*) FILTER (WHERE i94mon IS NOT NULL AND (i94mon <> trunc(i94mon) OR i94mon > 2147483647 OR i94mon < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94cit' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94cit)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94cit))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94res' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94res)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94res))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94port' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(i94port)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94port))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'arrdate' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(arrdate)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(arrdate))) END AS actual_type, count(*) FILTER (WHERE arrdate IS NOT NULL AND arrdate <> trunc(arrdate)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94mode' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94mode)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94mode))) END AS actual_type, count(*) FILTER (WHERE i94mode IS NOT NULL AND (i94mode <> trunc(i94mode) OR i94mode > 2147483647 OR i94mode < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94addr' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(i94addr)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94addr))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(depdate)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(depdate))) END AS actual_type, count(*) FILTER (WHERE depdate IS NOT NULL AND depdate <> trunc(depdate)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94bir' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94bir)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94bir))) END AS actual_type, count(*) FILTER (WHERE i94bir IS NOT NULL AND (i94bir <> trunc(i94bir) OR i94bir > 2147483647 OR i94bir < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'i94visa' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(i94visa)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(i94visa))) END AS actual_type, count(*) FILTER (WHERE i94visa IS NOT NULL AND (i94visa <> trunc(i94visa) OR i94visa > 2147483647 OR i94visa < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'count' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(count)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(count))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'dtadfile' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(dtadfile)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(dtadfile))) END AS actual_type, count(*) FILTER (WHERE dtadfile IS NOT NULL AND NOT coalesce(regexp_full_match(dtadfile, '[0-9]{8}') AND try_strptime(dtadfile, '%Y%m%d') IS NOT NULL, false)) AS uncastable FROM arrivals
UNION ALL
SELECT 'visapost' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(visapost)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(visapost))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'occup' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(occup)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(occup))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'entdepa' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(entdepa)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(entdepa))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'entdepd' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(entdepd)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(entdepd))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'entdepu' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(entdepu)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(entdepu))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'matflag' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(matflag)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(matflag))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(biryear)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(biryear))) END AS actual_type, count(*) FILTER (WHERE biryear IS NOT NULL AND (biryear <> trunc(biryear) OR biryear > 2147483647 OR biryear < -2147483648)) AS uncastable FROM arrivals
UNION ALL
SELECT 'dtaddto' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(dtaddto)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(dtaddto))) END AS actual_type, count(*) FILTER (WHERE dtaddto IS NOT NULL AND NOT coalesce(regexp_full_match(dtaddto, '[0-9]{8}') AND try_strptime(dtaddto, '%m%d%Y') IS NOT NULL, false)) AS uncastable FROM arrivals
UNION ALL
SELECT 'gender' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(gender)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(gender))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'insnum' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(insnum)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(insnum))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'airline' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(airline)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(airline))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'admnum' AS column_name, 'double' AS expected_type, true AS present, CASE any_value(typeof(admnum)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(admnum))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'fltno' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(fltno)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(fltno))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
UNION ALL
SELECT 'visatype' AS column_name, 'string' AS expected_type, true AS present, CASE any_value(typeof(visatype)) WHEN 'VARCHAR' THEN 'string' ELSE lower(any_value(typeof(visatype))) END AS actual_type, count(*) FILTER (WHERE false) AS uncastable FROM arrivals
