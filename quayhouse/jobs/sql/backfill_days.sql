WITH timed AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
)
SELECT seq, tick_day, id, last_updated, price, volume, received_at
FROM timed
WHERE CAST(timezone('UTC', received_at) AS DATE) <= tick_day
    OR tick_day BETWEEN DATE '2024-01-26' AND DATE '2024-01-28'
