-- Lines per second comma field, for lines with at least two fields.
WITH p AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines)
SELECT f[2] AS category, count(*) AS lines FROM p WHERE len(f) >= 2 GROUP BY 1
