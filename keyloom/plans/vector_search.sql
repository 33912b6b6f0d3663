-- The three labeled vectors nearest to the usable vector with the smallest id.
WITH u AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
q AS (SELECT vec_id AS query_id, v AS query FROM u ORDER BY vec_id LIMIT 1),
d AS (SELECT vec_id, label, sqrt(list_sum(list_transform(list_zip(v, query), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
      FROM u, q WHERE vec_id <> query_id AND len(v) = len(query))
SELECT CAST(row_number() OVER (ORDER BY distance, label NULLS LAST, vec_id) AS INT) AS rank, vec_id, label, distance
FROM d QUALIFY rank <= 3
