WITH latest AS (
    SELECT id, last_updated, price, volume, venue_id, batch_id, seq
    FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
),
readings AS (
    SELECT unnest(['folder', 'name']) AS route, * FROM latest
)
SELECT unnest(['merge_on_read', 'copy_on_write']) AS table_type, * FROM readings
