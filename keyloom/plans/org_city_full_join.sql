-- Organizations and cities by id, unmatched rows of both sides kept.
WITH o AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM org_lines),
c AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM city_lines),
o2 AS (SELECT line_id, f[1] AS org, f[2] AS city_id FROM o WHERE len(f) >= 2),
c2 AS (SELECT line_id, f[1] AS city_id, f[2] AS city FROM c WHERE len(f) >= 2)
SELECT o2.line_id AS org_line_id, c2.line_id AS city_line_id, o2.org, coalesce(o2.city_id, c2.city_id) AS city_id, c2.city
FROM o2 FULL JOIN c2 ON o2.city_id = c2.city_id
