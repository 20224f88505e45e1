WITH versions AS (
    SELECT * FROM crypto_ticks WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) AS age
    FROM versions
)
SELECT
    id,
    max(ranked.last_updated) AS last_updated,
    first(ranked.price ORDER BY age) FILTER (ranked.price IS NOT NULL) AS price,
    first(volume ORDER BY age) FILTER (volume IS NOT NULL) AS volume,
    first(market_cap ORDER BY age) FILTER (market_cap IS NOT NULL) AS market_cap,
    first(ranked.last_updated ORDER BY age) FILTER (ranked.price IS NOT NULL) AS price_updated
FROM ranked
GROUP BY id
