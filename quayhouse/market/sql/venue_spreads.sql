WITH priced AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, last_updated) AS period_start
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
per_venue AS (
    SELECT id, period_start, venue_id, last(price ORDER BY last_updated, seq) AS price
    FROM priced
    WHERE venue_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    period_start,
    count(*) AS venue_count,
    min(price) AS low_price,
    first(venue_id ORDER BY price, venue_id) AS low_venue_id,
    max(price) AS high_price,
    first(venue_id ORDER BY price DESC, venue_id) AS high_venue_id,
    CAST(high_price - low_price AS DOUBLE) / low_price AS spread
FROM per_venue
GROUP BY id, period_start
HAVING count(*) >= 2
