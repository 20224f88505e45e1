WITH versions AS (
    SELECT * FROM crypto_ticks WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
),
merged AS (
    SELECT id, last_updated, price, volume, venue_id, batch_id, seq FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT merged.*, held.id IS NOT NULL AND held.venue_id IS DISTINCT FROM merged.venue_id AS moved
FROM merged
LEFT JOIN stored_ticks AS held ON held.id = merged.id
