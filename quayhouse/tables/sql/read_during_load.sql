WITH versions AS (
    SELECT * FROM crypto_ticks WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
),
visible AS (
    SELECT 'first_upsert' AS during, * FROM versions WHERE batch_id IS NULL
    UNION ALL
    SELECT 'second_upsert', * FROM versions
    WHERE batch_id IS NULL OR batch_id < (SELECT max(batch_id) FROM versions)
    UNION ALL
    SELECT 'compaction', * FROM versions
)
SELECT during, id, last_updated, price, volume, venue_id, batch_id, seq
FROM visible
QUALIFY row_number() OVER (
    PARTITION BY during, id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
