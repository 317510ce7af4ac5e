-- Level intervals per user: runs of consecutive events with one level.
WITH r AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, level, ts,
         row_number() OVER w AS pos, lag(level) OVER w AS prev,
         count(*) OVER (PARTITION BY TRY_CAST(userId AS INTEGER)) AS n
  FROM log_feed WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL
  WINDOW w AS (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY ts, src_file, src_line)
), s AS (SELECT * FROM r WHERE pos = 1 OR prev IS DISTINCT FROM level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY pos) * 1000) AS valid_to,
       coalesce(lead(pos) OVER (PARTITION BY user_id ORDER BY pos), n + 1) - pos AS events
FROM s
