WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS load_no FROM crypto_ticks
),
folded AS (
    SELECT * FROM numbered WHERE id IS NOT NULL AND load_no <= 6
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
)
SELECT id, last_updated, price, volume, venue_id, batch_id, seq
FROM folded
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
