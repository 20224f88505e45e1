WITH tick_columns(name, type) AS (
    VALUES
        ('id', 'BIGINT'),
        ('last_updated', 'TIMESTAMP WITH TIME ZONE'),
        ('price', 'DECIMAL(18,8)'),
        ('market_cap', 'DECIMAL(18,2)')
),
post_columns(name, type) AS (
    VALUES ('userid', 'INTEGER'), ('id', 'INTEGER'), ('title', 'VARCHAR'), ('body', 'VARCHAR')
),
expected AS (
    SELECT 'crypto_ticks' AS table_name, * FROM tick_columns
    UNION ALL SELECT 'stored_ticks', * FROM tick_columns
    UNION ALL SELECT 'posts', * FROM post_columns
),
ids AS (
    SELECT 'crypto_ticks' AS table_name, id FROM crypto_ticks
    UNION ALL SELECT 'stored_ticks', id FROM stored_ticks
    UNION ALL SELECT 'posts', id FROM posts
),
checked AS (
    SELECT
        expected.table_name,
        count(*) FILTER (data_type IS NULL) AS missing_column,
        count(*) FILTER (data_type <> type) AS wrong_type,
        (SELECT count(*) - count(id) FROM ids WHERE ids.table_name = expected.table_name)
            AS null_key,
        (SELECT count(id) - count(DISTINCT id) FROM ids WHERE ids.table_name = expected.table_name)
            AS repeated_key
    FROM expected
    LEFT JOIN information_schema.columns AS actual
        ON actual.table_name = expected.table_name AND lower(column_name) = name
    GROUP BY expected.table_name
)
SELECT table_name, check_name, violations, violations = 0 AS passed
FROM checked
UNPIVOT (violations FOR check_name IN (missing_column, wrong_type, null_key, repeated_key))
