WITH timed AS (
    SELECT DISTINCT * FROM crypto_ticks WHERE id IS NOT NULL AND last_updated IS NOT NULL
),
loads AS (
    SELECT batch_id, max(least(last_updated, received_at)) AS newest FROM timed GROUP BY batch_id
),
cutoffs AS (
    SELECT later.batch_id, max(earlier.newest) - INTERVAL 10 MINUTE AS cutoff
    FROM loads AS later
    JOIN loads AS earlier ON earlier.batch_id < later.batch_id
    GROUP BY later.batch_id
)
SELECT seq, id, batch_id, last_updated, cutoff
FROM timed
JOIN cutoffs USING (batch_id)
WHERE last_updated < cutoff
