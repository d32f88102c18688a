-- Arrivals with id, state and mode, codes as int and day counts as dates.
SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid,
       TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr,
       TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon,
       i94cit,
       i94res,
       i94port,
       (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS arrdate,
       TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode,
       i94addr,
       (DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER)) AS depdate,
       TRY_CAST(trunc(i94bir) AS INTEGER) AS i94bir,
       TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       count,
       dtadfile,
       visapost,
       occup,
       entdepa,
       entdepd,
       entdepu,
       matflag,
       TRY_CAST(trunc(biryear) AS INTEGER) AS biryear,
       dtaddto,
       gender,
       insnum,
       airline,
       admnum,
       fltno,
       visatype
FROM arrivals
WHERE cicid IS NOT NULL AND i94addr IS NOT NULL AND i94mode IS NOT NULL
