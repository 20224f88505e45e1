WITH versions AS (
    SELECT * FROM crypto_ticks WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) AS place
    FROM versions
)
SELECT
    batch_id,
    count(DISTINCT id) AS stored_rows,
    stored_rows - count(*) FILTER (place = 1) AS dead_rows
FROM ranked
WHERE batch_id IS NOT NULL
GROUP BY batch_id
