-- Lines per class: ok or the first defect.
WITH p AS (SELECT regexp_replace(line, '\r$', '') AS l, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines)
SELECT CASE WHEN l = '' THEN 'blank'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_value'
            WHEN f[4] IS NULL OR NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 OR try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'no_time'
            ELSE 'ok' END AS reason, count(*) AS lines
FROM p GROUP BY 1
