-- Per user: plays, distinct songs and artists, listening time, first and last play.
WITH p AS (SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_feed WHERE page = 'NextSong')
SELECT user_id, count(*) AS plays,
       count(DISTINCT {'s': song, 'a': artist}) AS songs,
       count(DISTINCT artist) AS artists, coalesce(sum(length), 0) AS listen_seconds,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM p WHERE user_id IS NOT NULL GROUP BY user_id
