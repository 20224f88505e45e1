WITH timed AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
)
SELECT
    tick_day, id, last_updated, price, volume, venue_id, batch_id, seq,
    tick_day IN (
        SELECT tick_day FROM timed WHERE batch_id = (SELECT max(batch_id) FROM crypto_ticks)
    ) AS touched
FROM timed
QUALIFY row_number() OVER (
    PARTITION BY tick_day, id ORDER BY last_updated DESC, batch_id DESC, seq DESC
) = 1
