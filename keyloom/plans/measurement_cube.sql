-- Readings, averages and exact numbers of stations by category, terrain and month, with all subtotals.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, f[2] AS category, CAST(trim(f[3]) AS DOUBLE) AS value, try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') AS event_time
      FROM p WHERE len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
d AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM side_lines),
e AS (SELECT f[1] AS station, arg_min(f[3], line_id) AS terrain FROM d WHERE len(f) >= 3 GROUP BY 1),
j AS (SELECT category, coalesce(terrain, '') AS terrain, CAST(date_trunc('month', event_time) AS DATE) AS month, value, v.station
      FROM v LEFT JOIN e ON v.station = e.station)
SELECT category, terrain, month, count(*) AS n, avg(value) AS average, count(DISTINCT station) AS stations FROM j GROUP BY CUBE (category, terrain, month)
