-- Side lines split at the first comma.
WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM side_lines)
SELECT line_id, l[1:strpos(l, ',') - 1] AS key, l[strpos(l, ',') + 1:] AS rest FROM l WHERE strpos(l, ',') > 0
