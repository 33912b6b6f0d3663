-- Occurrences of each comma-field text over all positions; trailing empty fields dropped.
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS l FROM reading_lines),
t AS (SELECT unnest(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ',') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(l, ','), ',') END) AS token FROM l)
SELECT token, count(*) AS count FROM t GROUP BY token
