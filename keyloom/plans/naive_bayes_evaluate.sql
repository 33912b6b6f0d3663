-- Confusion counts on held-out labeled documents (doc_id mod 5 = 0).
WITH train AS (SELECT doc_id, label, text FROM doc_lines WHERE label IS NOT NULL AND doc_id % 5 <> 0),
tt AS (SELECT label, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM train),
vocab AS (SELECT DISTINCT token FROM tt),
vs AS (SELECT count(*) AS v FROM vocab),
labs AS (SELECT label, count(*) AS nd FROM train GROUP BY label),
ct AS (SELECT label, count(*) AS nt FROM tt GROUP BY label),
tc AS (SELECT label, token, count(*) AS n FROM tt GROUP BY 1, 2),
model AS (
  SELECT l.label, NULL::VARCHAR AS token, ln(l.nd / (SELECT sum(nd) FROM labs)) AS log_prob FROM labs l
  UNION ALL
  SELECT l.label, vocab.token, ln((coalesce(tc.n, 0) + 1) / (coalesce(ct.nt, 0) + (SELECT v FROM vs))) AS log_prob
  FROM labs l CROSS JOIN vocab LEFT JOIN tc ON tc.label = l.label AND tc.token = vocab.token LEFT JOIN ct ON ct.label = l.label), test AS (SELECT doc_id, label, text FROM doc_lines WHERE label IS NOT NULL AND doc_id % 5 = 0),
occ AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM test),
sc AS (SELECT o.doc_id, m.label, sum(m.log_prob) AS s FROM occ o JOIN model m ON m.token = o.token GROUP BY 1, 2),
full_scores AS (SELECT t.doc_id, p.label, p.log_prob + coalesce(sc.s, 0) AS score
        FROM test t CROSS JOIN (SELECT label, log_prob FROM model WHERE token IS NULL) p
        LEFT JOIN sc ON sc.doc_id = t.doc_id AND sc.label = p.label),
best AS (SELECT doc_id, label, score, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, label) AS o FROM full_scores)
SELECT CAST(t.label AS INTEGER) AS actual, CAST(b.label AS INTEGER) AS predicted, count(*) AS docs FROM best b JOIN test t USING (doc_id) WHERE b.o = 1 GROUP BY 1, 2
