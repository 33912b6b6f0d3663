-- Bloom filter size for the distinct side keys at p = 0.01.
WITH k AS (SELECT count(DISTINCT l[1:strpos(l, ',') - 1]) AS n
           FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM side_lines) WHERE strpos(l, ',') > 0),
m AS (SELECT n, CAST(0.01 AS DOUBLE) AS p, CASE WHEN n = 0 THEN 1 ELSE greatest(1, CAST(floor(-n * ln(0.01) / (ln(2) * ln(2))) AS BIGINT)) END AS m FROM k)
SELECT n, p, m, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, floor(m / n * ln(2) + 0.5)) END AS INTEGER) AS k FROM m
