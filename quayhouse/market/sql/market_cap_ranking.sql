WITH timed AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
),
caps AS (
    SELECT tick_day, id, last(market_cap ORDER BY last_updated, seq) AS market_cap
    FROM timed
    WHERE timed.market_cap > 0
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS cap_rank,
        CAST(market_cap AS DOUBLE) / sum(market_cap) OVER whole_day AS market_share,
        CAST(sum(market_cap) OVER largest_first AS DOUBLE) / sum(market_cap) OVER whole_day
            AS cumulative_share
    FROM caps
    WINDOW
        whole_day AS (PARTITION BY tick_day),
        largest_first AS (PARTITION BY tick_day ORDER BY market_cap DESC, id)
)
SELECT today.*, before.cap_rank - today.cap_rank AS places_gained
FROM ranked AS today
LEFT JOIN ranked AS before ON before.id = today.id AND before.tick_day = today.tick_day - 1
