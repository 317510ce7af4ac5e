-- Staged text values longer than their declared byte limit.
WITH limits(table_name, column_name, max_bytes) AS (VALUES
  ('staging_events', 'artist', 256), ('staging_events', 'auth', 40), ('staging_events', 'firstName', 40),
  ('staging_events', 'gender', 20), ('staging_events', 'lastName', 40), ('staging_events', 'level', 20),
  ('staging_events', 'location', 100), ('staging_events', 'method', 256), ('staging_events', 'page', 256),
  ('staging_events', 'song', 200), ('staging_events', 'userAgent', 200),
  ('staging_songs', 'artist_id', 30), ('staging_songs', 'artist_location', 300), ('staging_songs', 'artist_name', 256),
  ('staging_songs', 'song_id', 40), ('staging_songs', 'title', 200)
), vals AS (
  SELECT 'staging_events' AS table_name, column_name, value FROM
    (UNPIVOT (SELECT artist, auth, firstName, gender, lastName, level, location, method, page, song, userAgent FROM log_feed)
     ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'staging_songs', column_name, value FROM
    (UNPIVOT (SELECT artist_id, artist_location, artist_name, song_id, title FROM song_feed)
     ON COLUMNS(*) INTO NAME column_name VALUE value)
)
SELECT l.table_name, l.column_name, CAST(l.max_bytes AS INTEGER) AS max_bytes,
       count(v.value) FILTER (WHERE octet_length(encode(v.value)) > l.max_bytes) AS too_long,
       count(v.value) FILTER (WHERE octet_length(encode(v.value)) > l.max_bytes) = 0 AS passed
FROM limits l LEFT JOIN vals v USING (table_name, column_name)
GROUP BY 1, 2, 3
