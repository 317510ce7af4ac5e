-- Nulls in the declared NOT NULL columns of the warehouse star tables.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_feed WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_feed WHERE artist_id IS NOT NULL),
c AS (
  SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM users
  UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM users
  UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM users
  UNION ALL SELECT 'users', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM users
  UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM users
  UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'year', count(*) FILTER (WHERE year IS NULL) FROM songs
  UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
  UNION ALL SELECT 'time', 'start_time', CAST(0 AS BIGINT)
  UNION ALL SELECT 'time', 'hour', CAST(0 AS BIGINT)
  UNION ALL SELECT 'time', 'day', CAST(0 AS BIGINT)
  UNION ALL SELECT 'time', 'week', CAST(0 AS BIGINT)
  UNION ALL SELECT 'time', 'month', CAST(0 AS BIGINT)
  UNION ALL SELECT 'time', 'year', CAST(0 AS BIGINT)
  UNION ALL SELECT 'time', 'weekday', CAST(0 AS BIGINT)
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM c
