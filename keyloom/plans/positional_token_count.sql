-- Tokens of text lines paired with the city line of the same line number.
WITH c AS (SELECT line_no, regexp_replace(line, '\r$', '') AS side_line FROM city_lines),
t AS (SELECT c.side_line, unnest(regexp_extract_all(regexp_replace(t.line, '\r$', ''), '[^ \t\n\r\f]+')) AS token
      FROM text_lines t LEFT JOIN c ON t.line_no = c.line_no)
SELECT token, side_line, count(*) AS count FROM t GROUP BY 1, 2
