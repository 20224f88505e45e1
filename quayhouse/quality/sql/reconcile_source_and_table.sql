WITH latest AS (
    SELECT * FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT
    coalesce(latest.id, held.id) AS id,
    CASE
        WHEN held.id IS NULL THEN 'missing'
        WHEN latest.id IS NULL THEN 'extra'
        WHEN coalesce(held.last_updated, '-infinity') < latest.last_updated THEN 'behind'
        WHEN held.last_updated > coalesce(latest.last_updated, '-infinity') THEN 'ahead'
        WHEN held.price IS DISTINCT FROM latest.price THEN 'differs'
        ELSE 'equal'
    END AS verdict,
    latest.last_updated AS source_updated,
    held.last_updated AS stored_updated,
    latest.price AS source_price,
    held.price AS stored_price
FROM latest
FULL JOIN stored_ticks AS held ON held.id = latest.id
