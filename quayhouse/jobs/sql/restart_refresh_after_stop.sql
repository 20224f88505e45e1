WITH latest AS (
    SELECT * FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT 'after_stop' AS moment, id, last_updated, price, volume, venue_id FROM stored_ticks
UNION ALL
SELECT 'after_restart', id, last_updated, price, volume, venue_id FROM latest
