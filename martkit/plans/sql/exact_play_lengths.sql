-- Play lengths per level, the values the quantile estimates are ranked among.
SELECT level, length FROM activity_log WHERE page = 'NextSong' AND length IS NOT NULL
