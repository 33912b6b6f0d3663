-- Distinct organizations and matching org lines per (city_id, city).
WITH o AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM org_lines),
c AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM city_lines)
SELECT c.f[1] AS city_id, c.f[2] AS city, count(DISTINCT o.f[1]) AS orgs, count(*) AS org_lines
FROM o JOIN c ON o.f[2] = c.f[1] WHERE len(o.f) >= 2 AND len(c.f) >= 2 GROUP BY 1, 2
