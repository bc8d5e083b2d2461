WITH RECURSIVE
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON a = target
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(target) AS component_id,
    min(target) = vec_id AS kept
FROM reached
GROUP BY vec_id
