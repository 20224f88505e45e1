WITH current_posts AS (
    SELECT * FROM posts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_id DESC, userid DESC, title DESC, body DESC
    ) = 1
),
-- Splitting at the dollar signs stands in for a look-behind, which DuckDB lacks.
runs AS (
    SELECT id, userid, string_split(body, '$') AS parts, unnest(range(2, len(parts) + 1)) AS n
    FROM current_posts
),
mentions AS (
    SELECT id, userid, lower(regexp_extract(parts[n], '^[A-Za-z]+')) AS symbol
    FROM runs
    WHERE NOT regexp_matches(parts[n - 1], '[A-Za-z0-9]$')
),
owners AS (
    SELECT lower(trim(symbol, ' ')) AS symbol, min(id) AS id
    FROM coins
    WHERE regexp_full_match(coins.symbol, ' *[A-Za-z]+ *')
    GROUP BY 1
)
SELECT
    owners.id,
    count(*) AS mention_count,
    count(DISTINCT mentions.id) AS post_count,
    count(DISTINCT userid) AS author_count,
    any_value(price) AS price
FROM mentions
JOIN owners USING (symbol)
LEFT JOIN stored_ticks ON stored_ticks.id = owners.id
GROUP BY owners.id
