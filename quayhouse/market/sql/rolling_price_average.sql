WITH priced AS (
    SELECT DISTINCT *
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
)
SELECT
    seq, id, last_updated, price,
    count(*) OVER last_day AS window_ticks,
    avg(CAST(price AS DOUBLE)) OVER last_day AS mean_price,
    CAST(coalesce(sum(volume) FILTER (volume > 0) OVER last_day, 0) AS DECIMAL(28, 4))
        AS window_volume
FROM priced
WINDOW last_day AS (
    PARTITION BY id ORDER BY last_updated RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW
)
