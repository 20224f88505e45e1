WITH priced AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, last_updated) AS hour_start
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
offered AS (SELECT *, hour_start + to_hours(unnest(range(25))) AS grid_time FROM priced)
SELECT id, grid_time, seq, last_updated, price
FROM offered
WHERE last_updated <= grid_time AND grid_time < last_updated + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY id, grid_time ORDER BY last_updated DESC, seq DESC) = 1
