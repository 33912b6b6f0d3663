-- Paths and distinct grandchildren per grandparent.
WITH e AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM edge_lines),
g AS (SELECT line_id, f[1] AS child, f[2] AS parent FROM e WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> '')
SELECT b.parent AS grandparent, count(*) AS paths, count(DISTINCT a.child) AS grandchildren
FROM g a JOIN g b ON a.parent = b.child GROUP BY 1
