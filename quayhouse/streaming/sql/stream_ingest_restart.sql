SELECT
    id, last_updated, price, volume, venue_id, batch_id, seq,
    count(*) OVER (PARTITION BY id) AS rows_seen
FROM crypto_ticks
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
