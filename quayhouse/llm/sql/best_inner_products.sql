WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS grid
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        asking.vec_id AS query_id,
        asked.vec_id,
        CAST(list_inner_product(asking.grid, asked.grid) AS BIGINT) AS score
    FROM vectors AS asking
    JOIN vectors AS asked ON asked.vec_id <> asking.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 20
