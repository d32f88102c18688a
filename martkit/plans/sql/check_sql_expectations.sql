-- The default checks, each with its observed first cell as text and whether it equals the expected value.
WITH checks AS (
    SELECT 'plays_present' AS check_name,
           CAST((SELECT count(*) > 0 FROM activity_log WHERE page = 'NextSong') AS VARCHAR) AS observed,
           'true' AS expected
    UNION ALL
    SELECT 'events_have_ts', CAST((SELECT count(*) FROM activity_log WHERE ts IS NULL) AS VARCHAR), '0'
    UNION ALL
    SELECT 'songs_have_ids', CAST((SELECT count(*) FROM song_catalog WHERE song_id IS NULL) AS VARCHAR), '0'
    UNION ALL
    SELECT 'first_play_page',
           (SELECT page FROM activity_log WHERE page = 'NextSong' GROUP BY page ORDER BY page LIMIT 1),
           'NextSong'
    UNION ALL
    SELECT 'no_rows_is_null', CAST((SELECT max(ts) FROM activity_log WHERE ts IS NULL) AS VARCHAR), NULL
)
SELECT check_name, observed, expected, observed IS NOT DISTINCT FROM expected AS passed FROM checks
