-- Edge lines on a loop, with the loop's smallest node and its number of nodes.
WITH RECURSIVE p AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM edge_lines),
e AS (SELECT line_id, f[1] AS child, f[2] AS parent FROM p WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
r(a, b) AS (SELECT DISTINCT child, parent FROM e UNION SELECT r.a, e.parent FROM r JOIN e ON r.b = e.child),
g AS (SELECT x.a, min(x.b) AS loop, count(*) AS nodes FROM r x JOIN r y ON x.a = y.b AND x.b = y.a GROUP BY x.a)
SELECT line_id, child, parent, g.loop, g.nodes FROM e JOIN g ON child = g.a JOIN g h ON parent = h.a WHERE g.loop = h.loop
