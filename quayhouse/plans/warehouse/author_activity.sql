-- How much each author has written, over the current posts.
SELECT
    userid,
    count(*) AS post_count,
    count_if(coalesce(title, '') = '') AS untitled_count,
    sum(body_length) AS body_chars,
    min(struct(-body_length, id)).id AS longest_post_id
FROM (
    SELECT id, userid, title, coalesce(length(body), 0) AS body_length
    FROM {{ ref('current_posts') }}
    WHERE userid IS NOT NULL
)
GROUP BY userid
