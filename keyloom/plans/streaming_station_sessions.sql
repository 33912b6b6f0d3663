-- Runs of readings that follow each other by less than a day.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, f[2] AS category, CAST(trim(f[3]) AS DOUBLE) AS value, try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') AS event_time
      FROM p WHERE len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
o AS (SELECT *, coalesce(epoch(event_time - lag(event_time) OVER w) >= 86400, true) AS opens FROM v WINDOW w AS (PARTITION BY station ORDER BY event_time)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY station ORDER BY event_time) AS session FROM o)
SELECT station, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n, avg(value) AS average FROM s GROUP BY station, session
