-- Reading lines whose key has a description line.
WITH s AS (SELECT DISTINCT l[1:strpos(l, ',') - 1] AS key FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM side_lines) WHERE strpos(l, ',') > 0),
r AS (SELECT line_id, l[1:strpos(l, ',') - 1] AS key FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM reading_lines) WHERE strpos(l, ',') > 0)
SELECT line_id, key FROM r WHERE key IN (SELECT key FROM s)
