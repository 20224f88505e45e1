WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS load_no FROM crypto_ticks
),
visible AS (
    SELECT 'ro' AS reading, * FROM numbered WHERE load_no <= 4
    UNION ALL
    SELECT 'rt', * FROM numbered
)
SELECT reading, id, last_updated, price, volume, venue_id, batch_id, seq
FROM visible
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading, id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
