WITH priced AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
described AS (
    SELECT priced.*, coalesce(area, 'unknown') AS area, coalesce(category, 'unknown') AS category
    FROM priced
    LEFT JOIN venues USING (venue_id)
    LEFT JOIN coins USING (id)
),
grained AS (
    SELECT 'area_category' AS grain, * FROM described
    UNION ALL SELECT 'area', * REPLACE ('all' AS category) FROM described
    UNION ALL SELECT 'category', * REPLACE ('all' AS area) FROM described
    UNION ALL SELECT 'day', * REPLACE ('all' AS area, 'all' AS category) FROM described
)
SELECT
    tick_day, grain, area, category,
    count(*) AS tick_count,
    count(DISTINCT id) AS coin_count,
    coalesce(sum(CAST(price AS DOUBLE) * volume) FILTER (volume > 0), 0) AS turnover
FROM grained
GROUP BY tick_day, grain, area, category
