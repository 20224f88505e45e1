-- Where the latest prices of each category were reported.
SELECT
    coalesce(venues.area, 'unknown') AS area,
    categorized.category,
    count(*) AS coin_count,
    CAST(coalesce(sum(categorized.market_cap), 0) AS DECIMAL(28, 2)) AS total_market_cap
FROM {{ ref('categorized_ticks') }} AS categorized
JOIN {{ ref('ticks') }} AS ticks ON ticks.id = categorized.id
LEFT JOIN {{ ref('venues') }} AS venues ON venues.venue_id = ticks.venue_id
GROUP BY ALL
