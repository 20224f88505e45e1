WITH priced AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
)
SELECT
    id,
    tick_day,
    first(price ORDER BY last_updated, seq) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY last_updated, seq) AS close_price,
    count(*) AS tick_count,
    max(batch_id) AS last_batch_id
FROM priced
GROUP BY ALL
