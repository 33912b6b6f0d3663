-- Each distinct whitespace token once.
SELECT DISTINCT unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+')) AS token FROM text_lines
