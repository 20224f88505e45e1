WITH priced AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, last_updated) AS hour_start
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
)
SELECT
    id,
    hour_start,
    first(price ORDER BY last_updated, seq) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY last_updated, seq) AS close_price,
    count(*) AS tick_count,
    CAST(coalesce(sum(volume) FILTER (volume > 0), 0) AS DECIMAL(28, 4)) AS total_volume,
    sum(CAST(price AS DOUBLE) * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0) AS weighted_price
FROM priced
GROUP BY id, hour_start
