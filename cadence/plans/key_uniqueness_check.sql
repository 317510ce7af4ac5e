-- Duplicate primary keys of the distinct dimensions.
WITH plays AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS k, firstName, lastName, gender, level FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
songs AS (SELECT DISTINCT song_id AS k, title, artist_id, year, duration FROM song_feed WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id AS k, artist_name, artist_location, artist_latitude, artist_longitude FROM song_feed WHERE artist_id IS NOT NULL),
times AS (SELECT DISTINCT ts AS k FROM plays),
d AS (
  SELECT 'users' AS table_name, 'user_id' AS key_column, k, count(*) AS n FROM users GROUP BY k
  UNION ALL SELECT 'songs', 'song_id', k, count(*) FROM songs GROUP BY k
  UNION ALL SELECT 'artists', 'artist_id', k, count(*) FROM artists GROUP BY k
  UNION ALL SELECT 'time', 'start_time', CAST(k AS VARCHAR), count(*) FROM times GROUP BY k
)
SELECT table_name, key_column, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS extra_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM d GROUP BY 1, 2
