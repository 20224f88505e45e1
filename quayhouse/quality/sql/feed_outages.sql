SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT
        venue_id,
        lag(received_at) OVER (PARTITION BY venue_id ORDER BY received_at) AS gap_start,
        received_at AS gap_end
    FROM crypto_ticks
    WHERE venue_id IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 30 MINUTE
