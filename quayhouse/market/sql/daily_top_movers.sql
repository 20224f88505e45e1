WITH priced AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
closes AS (
    SELECT
        id,
        tick_day,
        last(price ORDER BY last_updated, seq) AS close_price,
        CAST(CAST(close_price AS DECIMAL(38, 8)) * 100000000 AS BIGINT) AS units
    FROM priced
    GROUP BY id, tick_day
),
moves AS (
    SELECT today.*, before.close_price AS previous_close, today.units / before.units AS price_ratio
    FROM closes AS today
    JOIN closes AS before ON before.id = today.id AND before.tick_day = today.tick_day - 1
),
placed AS (
    SELECT *, 'gainer' AS side,
        row_number() OVER (PARTITION BY tick_day ORDER BY price_ratio DESC, id) AS place
    FROM moves WHERE price_ratio > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY tick_day ORDER BY price_ratio, id)
    FROM moves WHERE price_ratio < 1
)
SELECT
    tick_day, side, CAST(place AS INTEGER) AS place,
    id, symbol, close_price, previous_close, price_ratio
FROM placed
LEFT JOIN coins USING (id)
WHERE place <= 10
