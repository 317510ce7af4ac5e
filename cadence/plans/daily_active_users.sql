-- Distinct listeners and plays per UTC day.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date,
       count(DISTINCT TRY_CAST(userId AS INTEGER)) AS users, count(*) AS plays
FROM log_feed WHERE page = 'NextSong' GROUP BY 1
