-- Per (user, session): events, plays, start, end, listening time.
WITH r AS (SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_feed)
SELECT user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds
FROM r WHERE user_id IS NOT NULL GROUP BY 1, 2
