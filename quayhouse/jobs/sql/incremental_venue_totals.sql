WITH keyed AS (SELECT DISTINCT * FROM crypto_ticks WHERE id IS NOT NULL),
snapshots AS (
    SELECT loads.batch_id, keyed.venue_id, keyed.market_cap
    FROM (SELECT DISTINCT batch_id FROM keyed) AS loads
    JOIN keyed ON keyed.batch_id <= loads.batch_id
    QUALIFY row_number() OVER (
        PARTITION BY loads.batch_id, id ORDER BY last_updated DESC, keyed.batch_id DESC, seq DESC
    ) = 1
)
SELECT
    batch_id,
    venue_id,
    count(*) AS coin_count,
    CAST(coalesce(sum(market_cap), 0) AS DECIMAL(28, 2)) AS total_market_cap
FROM snapshots
WHERE venue_id IS NOT NULL
GROUP BY ALL
