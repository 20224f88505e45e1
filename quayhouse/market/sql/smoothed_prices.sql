WITH priced AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, last_updated) AS hour_start
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
closes AS (
    SELECT id, hour_start, last(price ORDER BY last_updated, seq) AS close_price
    FROM priced
    GROUP BY ALL
),
histories AS (
    SELECT *, list(CAST(close_price AS DOUBLE)) OVER (PARTITION BY id ORDER BY hour_start) AS so_far
    FROM closes
)
SELECT
    id,
    hour_start,
    close_price,
    list_reduce(so_far, lambda mean, price: mean + (price - mean) * 2 / 13) AS fast_average,
    list_reduce(so_far, lambda mean, price: mean + (price - mean) * 2 / 27) AS slow_average
FROM histories
