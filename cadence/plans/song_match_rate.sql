-- Per UTC day: plays, plays whose song is in the song feed, ratio.
WITH p AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date,
         EXISTS (SELECT 1 FROM song_feed s WHERE s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length) AS hit
  FROM log_feed l WHERE page = 'NextSong'
)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       (count(*) FILTER (WHERE hit)) / count(*) AS match_rate
FROM p GROUP BY 1
