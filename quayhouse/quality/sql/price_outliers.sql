WITH priced AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
medians AS (
    SELECT id, tick_day, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY id, tick_day
    HAVING count(*) >= 3
)
SELECT seq, id, tick_day, price, median_price, CAST(price AS DOUBLE) / median_price AS price_ratio
FROM priced
JOIN medians USING (id, tick_day)
WHERE 5 * abs(CAST(price AS DECIMAL(38, 8)) - median_price) > median_price
