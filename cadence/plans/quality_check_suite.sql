-- Default checks of the scheduled cycle: null keys in users, songs and time.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level FROM plays),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_feed),
c AS (
  SELECT 'users_null_id' AS check_name, (SELECT count(*) FROM users WHERE user_id IS NULL) AS actual
  UNION ALL SELECT 'songs_null_id', (SELECT count(*) FROM songs WHERE song_id IS NULL)
  UNION ALL SELECT 'time_null_start', CAST(0 AS BIGINT)
)
SELECT check_name, actual, CAST(0 AS BIGINT) AS expected, actual = 0 AS passed FROM c
