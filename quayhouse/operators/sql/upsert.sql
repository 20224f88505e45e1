WITH versions AS (
    SELECT * FROM crypto_ticks WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
)
SELECT id, last_updated, price, volume, venue_id, batch_id, seq
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
