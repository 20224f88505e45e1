WITH arrived AS (
    SELECT DISTINCT * FROM crypto_ticks WHERE received_at <= TIMESTAMPTZ '2024-02-01 00:00:00Z'
)
SELECT
    venue_id,
    venue_name,
    count(seq) AS tick_count,
    count(*) FILTER (received_at > last_updated + INTERVAL 1 HOUR) AS late_count,
    max(received_at) AS last_received,
    CASE
        WHEN last_received IS NULL THEN 'never'
        WHEN last_received < TIMESTAMPTZ '2024-01-31 00:00:00Z' THEN 'error'
        WHEN last_received < TIMESTAMPTZ '2024-01-31 23:00:00Z' THEN 'warn'
        ELSE 'pass'
    END AS verdict
FROM venues
LEFT JOIN arrived USING (venue_id)
GROUP BY venue_id, venue_name
