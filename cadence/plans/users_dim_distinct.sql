-- Distinct user tuples of plays with a user id.
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_feed WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
