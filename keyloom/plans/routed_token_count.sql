-- Comma-field counts with their routing bucket, length modulo three.
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS l FROM reading_lines),
t AS (SELECT unnest(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ',') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(l, ','), ',') END) AS token FROM l)
SELECT token, count(*) AS count, CAST(length(token) % 3 AS INTEGER) AS bucket FROM t GROUP BY token
