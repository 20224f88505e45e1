-- The current version of each post. An aggregate, unlike a ranking window, shrinks an often
-- rewritten post before the shuffle.
SELECT id, latest.userid, latest.title, latest.body, latest.batch_id
FROM (
    SELECT id, max(struct(batch_id, userid, title, body)) AS latest
    FROM {{ ref('posts') }}
    WHERE id IS NOT NULL
    GROUP BY id
)
