WITH versions AS (
    SELECT * FROM crypto_ticks WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_ticks
),
candidates AS (
    SELECT *, coalesce(last_updated, '-infinity') AS time FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
),
outcomes AS (
    SELECT *, max(time) OVER (
        PARTITION BY id ORDER BY batch_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held_time
    FROM candidates
)
SELECT
    id, last_updated, price, volume, venue_id, batch_id, seq,
    count(batch_id) OVER (PARTITION BY id) AS write_count
FROM outcomes
WHERE held_time IS NULL OR time >= held_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) = 1
