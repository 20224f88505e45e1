WITH current_posts AS (
    SELECT * FROM posts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_id DESC, userid DESC, title DESC, body DESC
    ) = 1
)
SELECT
    userid,
    count(*) AS post_count,
    count(*) FILTER (title IS NULL OR title = '') AS untitled_count,
    CAST(sum(coalesce(length(body), 0)) AS BIGINT) AS body_chars,
    first(id ORDER BY coalesce(length(body), 0) DESC, id) AS longest_post_id
FROM current_posts
WHERE userid IS NOT NULL
GROUP BY userid
