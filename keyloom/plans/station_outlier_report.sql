-- Readings more than three robust deviations from their station's median.
WITH p AS (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
v AS (SELECT *, f[1] AS station, CAST(trim(f[3]) AS DOUBLE) AS value,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%S') END AS event_time
      FROM p WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
a AS (SELECT station, median(value) AS median FROM v GROUP BY station),
b AS (SELECT v.station, a.median, median(abs(value - a.median)) AS spread FROM v JOIN a ON v.station = a.station GROUP BY 1, 2)
SELECT line_id, v.station, value, median, spread, (value - median) / (1.4826 * spread) AS score
FROM v JOIN b ON v.station = b.station WHERE spread > 0 AND abs((value - median) / (1.4826 * spread)) > 3
