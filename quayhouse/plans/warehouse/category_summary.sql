-- Size, market value and freshness of each category.
SELECT
    category,
    count(*) AS coin_count,
    count_if(price > 0) AS priced_count,
    CAST(coalesce(sum(market_cap), 0) AS DECIMAL(28, 2)) AS total_market_cap,
    max(last_updated) AS newest_update
FROM {{ ref('categorized_ticks') }}
GROUP BY category
