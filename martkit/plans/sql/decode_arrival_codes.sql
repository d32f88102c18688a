-- Every arrival with the trimmed labels of its codes.
SELECT a.cicid,
       (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM code_labels WHERE code_list = 'country' AND code = CASE WHEN a.i94cit = trunc(a.i94cit) THEN CAST(CAST(a.i94cit AS BIGINT) AS VARCHAR) END) AS citizenship,
       (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM code_labels WHERE code_list = 'country' AND code = CASE WHEN a.i94res = trunc(a.i94res) THEN CAST(CAST(a.i94res AS BIGINT) AS VARCHAR) END) AS residence,
       (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM code_labels WHERE code_list = 'port' AND code = a.i94port) AS port,
       (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM code_labels WHERE code_list = 'mode' AND code = CASE WHEN a.i94mode = trunc(a.i94mode) THEN CAST(CAST(a.i94mode AS BIGINT) AS VARCHAR) END) AS mode,
       (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM code_labels WHERE code_list = 'state' AND code = a.i94addr) AS state,
       (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM code_labels WHERE code_list = 'visa' AND code = CASE WHEN a.i94visa = trunc(a.i94visa) THEN CAST(CAST(a.i94visa AS BIGINT) AS VARCHAR) END) AS visa
FROM arrivals a
