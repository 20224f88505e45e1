-- The key and ordering values of three keyed tables. Times without a zone are taken as UTC.
SELECT 'bare_ticks' AS table_name, id AS record_key, last_updated AS ordered_at,
    bigint(NULL) AS tie_value
FROM {{ ref('bare_ticks') }}
UNION ALL
SELECT 'last_events', user_id, timestamp(string(ts) || 'Z'), event_id
FROM {{ ref('last_events') }}
UNION ALL
SELECT 'last_orders', o_custkey, timestamp(string(o_orderdate) || 'Z'), o_orderkey
FROM {{ ref('last_orders') }}
