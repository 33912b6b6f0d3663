-- One row per whitespace token occurrence with its position.
WITH a AS (SELECT line_id, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+') AS t FROM text_lines)
SELECT line_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS position, unnest(t) AS token FROM a WHERE len(t) > 0
