-- One row per distinct line text with its first line_id and copy count.
SELECT regexp_replace(line, '\r$', '') AS line, min(line_id) AS first_line_id, count(*) AS copies FROM reading_lines GROUP BY 1
