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
returns AS (
    SELECT now.*, ln(
        CAST(CAST(now.close_price AS DECIMAL(38, 8)) * 100000000 AS BIGINT)
        / CAST(CAST(earlier.close_price AS DECIMAL(38, 8)) * 100000000 AS BIGINT)
    ) AS log_return
    FROM closes AS now
    LEFT JOIN closes AS earlier
        ON earlier.id = now.id AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR
)
SELECT
    id,
    count(*) AS hour_count,
    count(log_return) AS return_count,
    sqrt(avg(log_return * log_return)) AS volatility,
    max(CAST(peak - close_price AS DOUBLE) / peak) AS max_drawdown
FROM (SELECT *, max(close_price) OVER (PARTITION BY id ORDER BY hour_start) AS peak FROM returns)
GROUP BY id
