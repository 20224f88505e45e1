WITH loaded AS (
    SELECT 'refreshed' AS moment, * FROM crypto_ticks
    WHERE batch_id < (SELECT max(batch_id) FROM crypto_ticks)
    UNION ALL
    SELECT 'republished', * FROM crypto_ticks
)
SELECT moment, id, last_updated, price, volume, market_cap, venue_id, received_at, batch_id, seq
FROM loaded
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY moment, id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
