-- Fan-out fact rows per (year, month) of the play time.
WITH p AS (SELECT * FROM log_feed WHERE page = 'NextSong'),
f AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time FROM p LEFT JOIN song_feed s
    ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS rows
FROM f GROUP BY 1, 2
