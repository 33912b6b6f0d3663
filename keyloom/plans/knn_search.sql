-- The three points nearest to (1, 1); ties by label, then line_id.
WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM point_lines),
s AS (SELECT line_id, l[1:strpos(l, ',') - 1] AS label, string_split(l[strpos(l, ',') + 1:], ',') AS c FROM l WHERE strpos(l, ',') > 0),
p AS (SELECT line_id, label, CAST(trim(c[1]) AS DOUBLE) AS x0, CAST(trim(c[2]) AS DOUBLE) AS x1 FROM s
      WHERE len(c) = 2 AND regexp_full_match(trim(c[1]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND regexp_full_match(trim(c[2]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')), d AS (SELECT line_id, label, sqrt(pow(x0 - 1.0, 2) + pow(x1 - 1.0, 2)) AS distance FROM p)
SELECT CAST(row_number() OVER (ORDER BY distance, label, line_id) AS INTEGER) AS rank, line_id, label, distance FROM d ORDER BY distance, label, line_id LIMIT 3
