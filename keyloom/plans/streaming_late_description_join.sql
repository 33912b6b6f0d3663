-- Every pair of a reading and a description of its station.
WITH p AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
d AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM side_lines)
SELECT p.line_id AS reading_line_id, d.line_id AS description_line_id, p.f[1] AS station, CAST(trim(p.f[3]) AS DOUBLE) AS value, d.f[2] AS site, d.f[3] AS terrain
FROM p JOIN d ON p.f[1] = d.f[1]
WHERE len(p.f) >= 3 AND regexp_full_match(trim(p.f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND len(d.f) >= 3
