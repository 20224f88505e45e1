-- Each coin's latest tick, with the coin's category.
SELECT
    ticks.id,
    ticks.last_updated,
    ticks.price,
    ticks.market_cap,
    coalesce(coins.category, 'unknown') AS category
FROM {{ ref('ticks') }} AS ticks
LEFT JOIN {{ ref('coins') }} AS coins ON coins.id = ticks.id
