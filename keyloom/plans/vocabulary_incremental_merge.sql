-- Vocabulary of labeled documents extended by new tokens of unlabeled ones.
WITH lt AS (SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM doc_lines WHERE label IS NOT NULL),
old AS (SELECT token, row_number() OVER (ORDER BY token) AS term_id FROM lt),
ut AS (SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM doc_lines WHERE label IS NULL),
new AS (SELECT token, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY token) AS term_id FROM ut WHERE token NOT IN (SELECT token FROM old))
SELECT token, CAST(term_id AS BIGINT) AS term_id, false AS is_new FROM old
UNION ALL SELECT token, CAST(term_id AS BIGINT) AS term_id, true AS is_new FROM new
