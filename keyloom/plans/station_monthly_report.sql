-- Monthly figures per station, with its description and the previous month's average.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, CAST(trim(f[3]) AS DOUBLE) AS value,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') END AS event_time
      FROM p WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
u AS (SELECT DISTINCT text, station, value, event_time FROM v WHERE event_time IS NOT NULL),
s AS (SELECT station, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS n, avg(value) AS average, median(value) AS median
      FROM u GROUP BY 1, 2),
d AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM side_lines),
e AS (SELECT f[1] AS station, arg_min(f, line_id) AS f FROM d WHERE len(f) >= 3 GROUP BY 1)
SELECT s.station, s.month, e.f[2] AS site, e.f[3] AS terrain, s.n, s.average, s.median, b.average AS previous_average
FROM s LEFT JOIN s AS b ON s.station = b.station AND b.month + INTERVAL 1 MONTH = s.month LEFT JOIN e ON s.station = e.station
