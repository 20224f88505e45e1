WITH priced AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTE, last_updated) AS slot
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
windowed AS (SELECT *, slot - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM priced)
SELECT
    coalesce(coins.category, 'unknown') AS category,
    window_start,
    count(*) AS tick_count,
    coalesce(sum(CAST(price AS DOUBLE) * volume) FILTER (volume > 0), 0) AS turnover
FROM windowed
LEFT JOIN coins USING (id)
GROUP BY 1, 2
