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
),
loads AS (
    SELECT
        batch_id,
        count(*) AS row_count,
        count(*) - count(id) AS null_keys,
        count(id) - count(DISTINCT id) AS superseded
    FROM crypto_ticks
    GROUP BY batch_id
),
counted AS (
    SELECT
        loads.*,
        count(id) FILTER (held_time IS NULL) AS inserts,
        count(id) FILTER (time >= held_time) AS updates,
        count(id) FILTER (time < held_time) AS stale
    FROM loads
    LEFT JOIN outcomes USING (batch_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT id) FROM versions
    WHERE versions.batch_id IS NULL OR versions.batch_id <= counted.batch_id
) AS table_rows
FROM counted
