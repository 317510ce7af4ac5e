-- Row counts of the relational job's five tables.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong')
SELECT 'songs' AS table_name, (SELECT count(DISTINCT song_id) FROM song_feed) AS row_count
UNION ALL SELECT 'artists', (SELECT count(DISTINCT artist_id) FROM song_feed)
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts) FROM plays)
UNION ALL SELECT 'users', (SELECT count(DISTINCT TRY_CAST(userId AS INTEGER)) FROM plays)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
