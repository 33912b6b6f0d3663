-- Every reading beside its station's latest earlier reading of another category.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, f[2] AS category, CAST(trim(f[3]) AS DOUBLE) AS value, try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') AS event_time
      FROM p WHERE len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
c AS (SELECT a.line_id, arg_min(b, (-epoch(b.event_time), b.line_id)) AS b
      FROM v a JOIN v b ON a.station = b.station AND a.category <> b.category AND b.event_time < a.event_time GROUP BY 1)
SELECT v.line_id, station, category, event_time, value, c.b.line_id AS other_line_id, c.b.category AS other_category, c.b.value AS other_value,
       value - c.b.value AS difference
FROM v LEFT JOIN c ON v.line_id = c.line_id
