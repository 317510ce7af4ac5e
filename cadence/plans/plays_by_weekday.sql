-- Plays per UTC weekday, Monday = 0, all seven days.
WITH d AS (SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday FROM log_feed WHERE page = 'NextSong'),
days AS (SELECT CAST(range AS INTEGER) AS weekday FROM range(7)),
c AS (SELECT weekday, count(*) AS plays FROM d GROUP BY 1)
SELECT weekday, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][weekday + 1] AS weekday_name, coalesce(plays, 0) AS plays
FROM days LEFT JOIN c USING (weekday)
