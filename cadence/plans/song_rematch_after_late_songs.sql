-- Each play with its song among the known songs, else among the rest of the song feed.
WITH s AS (
  SELECT title, artist_name, duration, song_id, artist_id, song_id IN (SELECT song_id FROM known_songs) AS early
  FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration, early ORDER BY song_id, src_file, src_line) = 1
)
SELECT p.src_file, p.src_line, make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level,
       coalesce(e.song_id, l.song_id) AS song_id, CASE WHEN e.song_id IS NULL THEN l.artist_id ELSE e.artist_id END AS artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent, e.song_id IS NULL AND l.song_id IS NOT NULL AS rematched
FROM log_feed p
LEFT JOIN s e ON e.early AND e.title = p.song AND e.artist_name = p.artist AND e.duration = p.length
LEFT JOIN s l ON NOT l.early AND l.title = p.song AND l.artist_name = p.artist AND l.duration = p.length
WHERE p.page = 'NextSong'
