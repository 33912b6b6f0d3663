-- Lines, valid lines, copies from earlier files and late lines per landed file.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, CAST(trim(f[3]) AS DOUBLE) AS value,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') END AS event_time
      FROM p WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
w AS (SELECT file, min(landed_at) AS landed, count(*) AS lines FROM reading_lines GROUP BY file),
o AS (SELECT *, row_number() OVER (ORDER BY landed NULLS LAST, file) AS place FROM w),
c AS (SELECT o.file, place, event_time, landed, min(place) OVER (PARTITION BY text) AS first_place FROM v JOIN o ON v.file = o.file)
SELECT o.file, o.lines, count(c.file) AS valid, count(*) FILTER (c.place > c.first_place) AS redelivered,
       CASE WHEN o.landed IS NOT NULL THEN count(*) FILTER (c.event_time < CAST(o.landed AS TIMESTAMP) - INTERVAL 2 HOUR) END AS late
FROM o LEFT JOIN c ON o.file = c.file GROUP BY o.file, o.lines, o.landed
