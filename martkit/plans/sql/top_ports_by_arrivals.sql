-- The ten ports with the most air arrivals, with their names.
WITH counts AS (
    SELECT i94port, count(*) AS arrivals FROM arrivals WHERE i94mode = 1 GROUP BY i94port
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY arrivals DESC, i94port COLLATE "C") AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, r.i94port, regexp_replace(p.label, '^\s+|\s+$', '', 'g') AS port_name, r.arrivals
FROM ranked r LEFT JOIN code_labels p ON p.code_list = 'port' AND p.code = r.i94port
WHERE rank <= 10
