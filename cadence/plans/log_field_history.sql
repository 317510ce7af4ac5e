-- Fields of the raw log by month and JSON type.
WITH o AS (
  SELECT replace(regexp_extract(src_file, '(\d{4}/\d{2})/', 1), '/', '-') AS month, body
  FROM log_lines WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
), f AS (
  SELECT month, e.key AS field, CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
         WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM o, json_each(o.body) e
), c AS (SELECT month, field, json_type, count(*) AS lines FROM f GROUP BY ALL)
SELECT month, field, json_type, lines,
       field IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level', 'location', 'method',
                 'page', 'registration', 'sessionId', 'song', 'status', 'ts', 'userAgent', 'userId') AS declared,
       month = min(month) OVER (PARTITION BY field, json_type) AS is_new
FROM c
