WITH latest AS (
    SELECT * FROM crypto_ticks
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT
    latest.id,
    CASE
        WHEN held.id IS NULL THEN 'insert'
        WHEN coalesce(latest.last_updated, '-infinity') < held.last_updated THEN 'stale'
        ELSE 'update'
    END AS change_kind,
    latest.seq,
    latest.last_updated,
    held.last_updated AS stored_last_updated
FROM latest
LEFT JOIN stored_ticks AS held ON held.id = latest.id
