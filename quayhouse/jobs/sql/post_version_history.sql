WITH delivered AS (
    SELECT * FROM posts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_id ORDER BY userid DESC, title DESC, body DESC
    ) = 1
),
starts AS (
    SELECT * FROM delivered
    WINDOW loads AS (PARTITION BY id ORDER BY batch_id)
    QUALIFY row_number() OVER loads = 1
        OR userid IS DISTINCT FROM lag(userid) OVER loads
        OR title IS DISTINCT FROM lag(title) OVER loads
        OR body IS DISTINCT FROM lag(body) OVER loads
)
SELECT
    id,
    row_number() OVER loads AS version_no,
    userid,
    title,
    body,
    batch_id AS from_batch,
    lead(batch_id) OVER loads AS to_batch,
    lead(batch_id) OVER loads IS NULL AS is_current
FROM starts
WINDOW loads AS (PARTITION BY id ORDER BY batch_id)
