-- For loads that fit one file, as do the hours of the last load.
WITH hours AS (
    SELECT batch_id, count(DISTINCT floor(epoch(received_at) / 3600)) AS partitions_before
    FROM crypto_ticks
    GROUP BY batch_id
),
loads AS (
    SELECT *, if(batch_id = max(batch_id) OVER (), partitions_before, 1) AS partitions_after
    FROM hours
)
SELECT DISTINCT crypto_ticks.*, partitions_before, partitions_after, partitions_after AS files_after
FROM crypto_ticks
JOIN loads USING (batch_id)
