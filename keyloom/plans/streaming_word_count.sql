-- Running word counts after every file has arrived equal the batch count.
WITH t AS (SELECT unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+')) AS token FROM text_lines)
SELECT token, count(*) AS count FROM t GROUP BY token
