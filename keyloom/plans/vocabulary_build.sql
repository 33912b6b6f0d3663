-- Distinct space-separated tokens of all documents.
WITH a AS (SELECT doc_id, CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(text, ' '), ' ') END AS t FROM doc_lines)
SELECT DISTINCT unnest(t) AS token FROM a
