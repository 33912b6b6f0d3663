-- Naive Bayes model: prior rows (token NULL) and add-one smoothed likelihoods.
WITH train AS (SELECT doc_id, label, text FROM doc_lines WHERE label IS NOT NULL AND TRUE),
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
  FROM labs l CROSS JOIN vocab LEFT JOIN tc ON tc.label = l.label AND tc.token = vocab.token LEFT JOIN ct ON ct.label = l.label)
SELECT CAST(label AS INTEGER) AS label, token, log_prob FROM model
