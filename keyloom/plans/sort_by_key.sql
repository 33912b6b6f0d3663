-- Word counts numbered in ascending binary token order.
WITH t AS (SELECT unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+')) AS token FROM text_lines)
SELECT CAST(row_number() OVER (ORDER BY token) AS BIGINT) AS position, token, count(*) AS count FROM t GROUP BY token
