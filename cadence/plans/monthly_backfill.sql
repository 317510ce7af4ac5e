-- Row counts after the cycle of each delivery month; the fact, and so the time dimension, grows from run to run.
WITH log AS (SELECT *, replace(regexp_extract(src_file, '^[^/]+/(\d{4}/\d{2})/', 1), '/', '-') AS run_month FROM log_feed),
months AS (SELECT run_month, count(*) AS events FROM log GROUP BY 1),
plays AS (SELECT * FROM log WHERE page = 'NextSong'),
fact AS (
  SELECT run_month, count(*) AS n FROM plays p
  LEFT JOIN song_feed s ON s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length) GROUP BY 1
), users AS (
  SELECT run_month, count(*) AS n
  FROM (SELECT DISTINCT run_month, TRY_CAST(userId AS INTEGER), firstName, lastName, gender, level FROM plays) GROUP BY 1
), sizes AS (
  SELECT run_month, events, coalesce(u.n, 0) AS users, sum(coalesce(f.n, 0)) OVER (ORDER BY run_month)::BIGINT AS plays,
         (SELECT count(*) FROM song_feed) AS feed,
         (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_feed)) AS songs,
         (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_feed)) AS artists
  FROM months LEFT JOIN fact f USING (run_month) LEFT JOIN users u USING (run_month)
)
SELECT run_month, t.table_name, t.row_count FROM sizes, LATERAL (VALUES
  ('staging_events', events), ('staging_songs', feed), ('songplays', plays), ('users', users), ('songs', songs), ('artists', artists), ('time', plays)
) t(table_name, row_count)
