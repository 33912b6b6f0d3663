-- Every grandchild, parent, grandparent path.
WITH e AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM edge_lines),
g AS (SELECT line_id, f[1] AS child, f[2] AS parent FROM e WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> '')
SELECT a.line_id AS child_line_id, b.line_id AS parent_line_id, a.child AS grandchild, a.parent, b.parent AS grandparent
FROM g a JOIN g b ON a.parent = b.child
