-- Every log row with a dense event number in log order.
SELECT row_number() OVER (ORDER BY ts, src_file, src_line) AS event_id,
       artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId
FROM log_feed
