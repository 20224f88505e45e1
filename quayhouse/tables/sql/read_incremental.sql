WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS load_no FROM crypto_ticks
)
SELECT id, last_updated, price, volume, venue_id, batch_id, seq
FROM numbered
WHERE id IS NOT NULL AND load_no <= 6
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1 AND load_no > 3
