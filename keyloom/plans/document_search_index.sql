-- Occurrences, first line and weight per token and document.
WITH t AS (SELECT file, line_no, unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+')) AS token FROM text_lines),
c AS (SELECT token, file, count(*) AS n, min(line_no) AS first_line FROM t GROUP BY 1, 2)
SELECT token, file, n, first_line,
       n * ln((SELECT count(DISTINCT file) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY token)) AS weight FROM c
