-- Authors and their posts, by how often the author writes.
SELECT
    CASE
        WHEN post_count = 1 THEN 'once'
        WHEN post_count < 10 THEN 'occasional'
        ELSE 'regular'
    END AS tier,
    count(*) AS author_count,
    sum(post_count) AS total_posts
FROM {{ ref('author_activity') }}
GROUP BY ALL
