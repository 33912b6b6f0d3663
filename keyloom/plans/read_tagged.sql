-- Organization and city lines as one tagged input.
SELECT CASE WHEN file LIKE '%orgs%' THEN 'org' ELSE 'city' END AS tag, line_id, regexp_replace(line, '\r$', '') AS line
FROM (SELECT * FROM org_lines UNION ALL SELECT * FROM city_lines)
WHERE file LIKE '%orgs%' OR file LIKE '%cities%'
