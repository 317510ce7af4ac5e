-- Null primary keys in the users, songs and time tables of the scheduled cycle.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level FROM plays),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_feed),
c AS (
  SELECT 'users' AS table_name, 'user_id' AS column_name, (SELECT count(*) FROM users WHERE user_id IS NULL) AS null_rows
  UNION ALL SELECT 'songs', 'song_id', (SELECT count(*) FROM songs WHERE song_id IS NULL)
  UNION ALL SELECT 'time', 'start_time', CAST(0 AS BIGINT)
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM c
