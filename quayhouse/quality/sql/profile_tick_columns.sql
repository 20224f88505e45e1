WITH as_text AS (
    SELECT batch_id, CAST(COLUMNS(* EXCLUDE batch_id) AS VARCHAR) FROM crypto_ticks
),
frequencies AS (
    SELECT batch_id, column_name, value, count(*) AS n
    FROM as_text
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            seq, id, last_updated, price, volume, market_cap, venue_id, received_at
        )
    )
    GROUP BY ALL
)
SELECT
    batch_id,
    column_name,
    CAST(sum(n) AS BIGINT) AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM frequencies
GROUP BY batch_id, column_name
