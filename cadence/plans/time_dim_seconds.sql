-- Distinct play seconds of plays with a user id, Sunday = 0.
WITH t AS (
  SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM log_feed
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
