-- Reading lines joined to side lines on the text before the first comma.
WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM reading_lines WHERE strpos(regexp_replace(line, '\r$', ''), ',') > 0),
r AS (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM side_lines WHERE strpos(regexp_replace(line, '\r$', ''), ',') > 0),
a AS (SELECT line_id, l[1:strpos(l, ',') - 1] AS key, l[strpos(l, ',') + 1:] AS rest FROM l),
b AS (SELECT line_id, l[1:strpos(l, ',') - 1] AS key, l[strpos(l, ',') + 1:] AS rest FROM r)
SELECT a.line_id AS left_line_id, b.line_id AS right_line_id, a.key, a.rest AS left_rest, b.rest AS right_rest
FROM a JOIN b ON a.key = b.key
