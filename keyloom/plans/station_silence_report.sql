-- Spells of more than seven days without a valid reading.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, CAST(trim(f[3]) AS DOUBLE) AS value,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') END AS event_time
      FROM p WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
t AS (SELECT DISTINCT station, event_time FROM v WHERE event_time IS NOT NULL),
n AS (SELECT station, event_time AS silent_from, lead(event_time) OVER (PARTITION BY station ORDER BY event_time) AS silent_until,
             max(event_time) OVER () AS latest FROM t)
SELECT station, silent_from, silent_until, epoch(coalesce(silent_until, latest) - silent_from) / 3600 AS hours
FROM n WHERE epoch(coalesce(silent_until, latest) - silent_from) > 604800
