WITH counted AS (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT id) AS id_count
    FROM posts
    GROUP BY batch_id
)
SELECT 'registered' AS stage, * FROM counted WHERE batch_id < (SELECT max(batch_id) FROM posts)
UNION ALL
SELECT 'synced', * FROM counted
UNION ALL
SELECT 'restored', * FROM counted
