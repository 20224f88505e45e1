WITH latest AS (
    SELECT * FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT
    id, symbol, category, venue_name, price, market_cap,
    row_number() OVER (PARTITION BY category ORDER BY market_cap DESC, id) AS category_rank,
    CAST(market_cap AS DOUBLE) / sum(market_cap) OVER (PARTITION BY category) AS category_share
FROM latest
LEFT JOIN coins USING (id)
LEFT JOIN venues USING (venue_id)
WHERE market_cap >= 1000000
