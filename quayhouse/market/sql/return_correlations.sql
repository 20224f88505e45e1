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
),
pairs AS (
    SELECT own.id, coins.quote_id, own.log_return AS y, quote.log_return AS x
    FROM returns AS own
    JOIN coins ON coins.id = own.id
    JOIN returns AS quote ON quote.id = coins.quote_id AND quote.hour_start = own.hour_start
    WHERE own.log_return IS NOT NULL AND quote.log_return IS NOT NULL
)
SELECT
    id,
    quote_id,
    count(*) AS pair_count,
    CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS beta,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY id, quote_id
HAVING count(*) >= 12
