-- Files, rows and plays of the log load.
SELECT count(DISTINCT src_file) AS files, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM log_feed
