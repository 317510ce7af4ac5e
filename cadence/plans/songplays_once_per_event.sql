-- The first delivery of each event that is a play, with its song and the number of deliveries.
WITH e AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries FROM stamped_log
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, src_file, src_line) = 1
), s AS (
  SELECT title, artist_name, duration, song_id, artist_id FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id, src_file, src_line) = 1
)
SELECT event_id, make_timestamp(ts * 1000) AS start_time, TRY_CAST(userId AS INTEGER) AS user_id, level, s.song_id, s.artist_id,
       sessionId AS session_id, location, userAgent AS user_agent, deliveries
FROM e LEFT JOIN s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
WHERE page = 'NextSong'
