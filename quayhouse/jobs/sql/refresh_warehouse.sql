WITH latest AS (
    SELECT * FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT
    coalesce(coins.category, 'unknown') AS category,
    count(*) AS coin_count,
    count(*) FILTER (price > 0) AS priced_count,
    CAST(coalesce(sum(market_cap), 0) AS DECIMAL(28, 2)) AS total_market_cap,
    max(last_updated) AS newest_update
FROM latest
LEFT JOIN coins USING (id)
GROUP BY 1
