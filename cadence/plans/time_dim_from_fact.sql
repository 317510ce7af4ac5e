-- One time row per whole-second fact row, month and weekday as text.
WITH p AS (
  SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, song, artist, length
  FROM log_feed WHERE page = 'NextSong'
), f AS (
  SELECT p.start_time FROM p LEFT JOIN song_feed s
    ON s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length)
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f
