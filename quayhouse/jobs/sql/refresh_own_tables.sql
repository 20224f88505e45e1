WITH versions AS (
    SELECT 'bare_ticks' AS table_name, id AS record_key, last_updated AS ordered_at,
        CAST(NULL AS BIGINT) AS tie_value
    FROM crypto_ticks
    UNION ALL
    SELECT 'last_events', user_id, ts AT TIME ZONE 'UTC', event_id FROM events
    UNION ALL
    SELECT 'last_orders', o_custkey, o_orderdate AT TIME ZONE 'UTC', o_orderkey FROM orders
)
SELECT * FROM versions
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, record_key ORDER BY ordered_at DESC, tie_value DESC
) = 1
