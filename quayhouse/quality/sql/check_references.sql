WITH named_coins(child_column, missing_id) AS (
    SELECT 'crypto_ticks.id', id FROM crypto_ticks
    UNION ALL SELECT 'stored_ticks.id', id FROM stored_ticks
    UNION ALL SELECT 'coins.quote_id', quote_id FROM coins
    UNION ALL SELECT 'coins.successor_id', successor_id FROM coins
),
named_venues(child_column, missing_id) AS (
    SELECT 'crypto_ticks.venue_id', venue_id FROM crypto_ticks
    UNION ALL SELECT 'stored_ticks.venue_id', venue_id FROM stored_ticks
)
SELECT child_column, missing_id, count(*) AS row_count
FROM (
    SELECT * FROM named_coins WHERE missing_id NOT IN (SELECT id FROM coins)
    UNION ALL
    SELECT * FROM named_venues WHERE missing_id NOT IN (SELECT venue_id FROM venues)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
