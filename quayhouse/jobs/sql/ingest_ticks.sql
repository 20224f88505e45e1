SELECT id, last_updated, price, volume, market_cap, venue_id, received_at, batch_id, seq
FROM crypto_ticks
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
