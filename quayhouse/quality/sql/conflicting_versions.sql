SELECT
    id,
    last_updated,
    count(DISTINCT seq) AS tick_count,
    count(DISTINCT row(price, volume, market_cap, venue_id)) AS variant_count,
    last(seq ORDER BY batch_id, seq) AS chosen_seq,
    last_updated = max(last_updated) OVER (PARTITION BY id) AS is_newest
FROM crypto_ticks
WHERE id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY id, last_updated
QUALIFY variant_count > 1
