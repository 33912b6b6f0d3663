-- One row per piece between single spaces with its position.
WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM text_lines),
a AS (SELECT line_id, CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(l, ' '), ' ') END AS t FROM l)
SELECT line_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS position, unnest(t) AS token FROM a WHERE len(t) > 0
