-- Distinct children and edge lines per parent.
WITH e AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM edge_lines)
SELECT f[2] AS parent, count(DISTINCT f[1]) AS children, count(*) AS edges
FROM e WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> '' GROUP BY 1
