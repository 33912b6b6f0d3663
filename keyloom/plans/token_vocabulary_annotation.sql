-- Every token occurrence with its term id in code point order.
WITH a AS (SELECT doc_id, CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(text, ' '), ' ') END AS t FROM doc_lines), o AS (SELECT doc_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS position, unnest(t) AS token FROM a WHERE len(t) > 0),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY token) AS BIGINT) AS term_id FROM (SELECT DISTINCT token FROM o))
SELECT o.doc_id, o.position, o.token, v.term_id FROM o JOIN v USING (token)
