-- Plays per UTC hour of day, all 24 hours, with their share.
WITH plays AS (
  SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour FROM log_feed WHERE page = 'NextSong'
), hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
counts AS (SELECT hour, count(*) AS plays FROM plays GROUP BY 1)
SELECT h.hour, coalesce(c.plays, 0) AS plays,
       CASE WHEN sum(coalesce(c.plays, 0)) OVER () > 0
            THEN coalesce(c.plays, 0) / sum(coalesce(c.plays, 0)) OVER () ELSE 0.0 END AS share
FROM hours h LEFT JOIN counts c USING (hour)
