-- Plays and distinct listeners per level.
SELECT level, count(*) AS plays, count(DISTINCT TRY_CAST(userId AS INTEGER)) AS users
FROM log_feed WHERE page = 'NextSong' GROUP BY level
