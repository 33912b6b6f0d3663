-- Monthly figures that lines changed after the month was over.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, f[2] AS category, CAST(trim(f[3]) AS DOUBLE) AS value, try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') AS event_time
      FROM p WHERE len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
u AS (SELECT text, any_value(station) AS station, any_value(value) AS value, CAST(date_trunc('month', any_value(event_time)) AS DATE) AS month,
             min(landed_at) AS landed FROM v GROUP BY text),
l AS (SELECT *, coalesce(landed < month + INTERVAL 1 MONTH, false) AS in_time FROM u)
SELECT station, month, count(*) FILTER (in_time) AS closed_n, avg(value) FILTER (in_time) AS closed_average, count(*) AS final_n, avg(value) AS final_average
FROM l GROUP BY 1, 2 HAVING NOT bool_and(in_time)
