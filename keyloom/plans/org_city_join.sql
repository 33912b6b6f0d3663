-- Organizations with their city name (inner join on the exact id text).
WITH o AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM org_lines),
c AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM city_lines)
SELECT o.line_id AS org_line_id, o.f[1] AS org, o.f[2] AS city_id, c.f[2] AS city
FROM o JOIN c ON o.f[2] = c.f[1] WHERE len(o.f) >= 2 AND len(c.f) >= 2
