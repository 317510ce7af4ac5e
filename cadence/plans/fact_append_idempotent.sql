-- The fact after appending the whole log batch twice: the whole-second fact once.
WITH p AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time, TRY_CAST(userId AS INTEGER) AS user_id
  FROM log_feed WHERE page = 'NextSong'
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN song_feed s
  ON s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length)
