-- Every reading with the average of its station's latest ten.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, f[2] AS category, CAST(trim(f[3]) AS DOUBLE) AS value, try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') AS event_time
      FROM p WHERE len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
w AS (SELECT line_id, station, event_time, value, count(*) OVER t AS n, avg(value) OVER t AS moving_average
      FROM v WINDOW t AS (PARTITION BY station ORDER BY event_time, line_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT line_id, station, event_time, value, CAST(n AS INTEGER) AS n, moving_average FROM w
