WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS load_no FROM crypto_ticks
),
withdrawn AS (
    SELECT id, seq FROM numbered
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1 AND load_no = 7
),
remaining AS (
    SELECT * FROM numbered
    WHERE load_no <> 7
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated DESC, batch_id DESC, seq DESC
    ) = 1
)
SELECT
    id,
    CASE WHEN remaining.seq IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
    withdrawn.seq AS withdrawn_seq,
    remaining.seq,
    last_updated,
    price,
    batch_id
FROM withdrawn
LEFT JOIN remaining USING (id)
