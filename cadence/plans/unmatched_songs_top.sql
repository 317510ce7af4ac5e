-- Twenty most played (song, artist) pairs without a song record.
WITH p AS (
  SELECT song, artist FROM log_feed l WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_feed s WHERE s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length)
), c AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song NULLS FIRST, artist NULLS FIRST) AS INTEGER) AS rank, song, artist, plays
FROM c ORDER BY plays DESC, song NULLS FIRST, artist NULLS FIRST LIMIT 20
