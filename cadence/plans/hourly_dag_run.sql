-- Row counts after one scheduled cycle from empty tables.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
fact AS (SELECT p.ts FROM plays p LEFT JOIN song_feed s ON s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length))
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM log_feed) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_feed)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(userId AS INTEGER), firstName, lastName, gender, level FROM plays))
UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_feed))
UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_feed))
UNION ALL SELECT 'time', (SELECT count(*) FROM fact)
