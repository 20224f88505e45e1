WITH kept AS (SELECT DISTINCT batch_id FROM crypto_ticks ORDER BY batch_id DESC LIMIT 3),
layered AS (
    SELECT *, CASE WHEN batch_id > (SELECT min(batch_id) FROM kept) THEN batch_id END AS pending
    FROM crypto_ticks
    WHERE id IS NOT NULL
)
SELECT
    CASE WHEN pending IS NULL THEN 'base' ELSE 'changes' END AS layer,
    id, last_updated, price, volume, venue_id, batch_id, seq
FROM layered
QUALIFY row_number() OVER (
    PARTITION BY id, pending ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
