WITH candidates AS (
    SELECT *, coalesce(last_updated, '-infinity') AS time FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
),
applied AS (
    SELECT * FROM candidates
    QUALIFY time = max(time) OVER (PARTITION BY id ORDER BY batch_id)
)
SELECT
    batch_id,
    id,
    CASE WHEN row_number() OVER loads = 1 THEN 'insert' ELSE 'update' END AS change_kind,
    seq,
    last_updated,
    price,
    lag(seq) OVER loads AS old_seq,
    lag(last_updated) OVER loads AS old_last_updated,
    lag(price) OVER loads AS old_price
FROM applied
WINDOW loads AS (PARTITION BY id ORDER BY batch_id)
