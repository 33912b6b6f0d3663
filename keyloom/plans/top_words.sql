-- The twenty most frequent whitespace tokens.
WITH t AS (SELECT unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+')) AS token FROM text_lines),
c AS (SELECT token, count(*) AS count FROM t GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token) AS INTEGER) AS rank, token, count FROM c ORDER BY count DESC, token LIMIT 20
