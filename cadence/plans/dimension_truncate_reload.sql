-- Users table after two truncate-then-insert loads: the distinct tuples once.
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_feed WHERE page = 'NextSong'
