-- Pairs of words that follow each other more often than expected.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS x, p[2] AS y, count(*) AS n FROM p GROUP BY 1, 2),
m AS (SELECT x, y, n, sum(n) OVER (PARTITION BY x) AS a, sum(n) OVER (PARTITION BY y) AS b, sum(n) OVER () AS total FROM c)
SELECT x AS first_token, y AS second_token, n, ln(n * total / (a::DOUBLE * b)) AS strength FROM m WHERE n >= 5 AND n * total > a * b
