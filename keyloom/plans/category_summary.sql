-- Per station and category count, average and median.
WITH p AS (SELECT line_id, file, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT line_id, file, f[1] AS station, f[2] AS category, CAST(trim(f[3]) AS DOUBLE) AS value,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') END AS event_time
      FROM p WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
SELECT station, category, count(*) AS n, avg(value) AS average, median(value) AS median FROM v GROUP BY 1, 2
