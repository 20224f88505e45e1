SELECT
    unnest(['table', 'ro', 'rt']) AS reading,
    'dropped' AS first_drop,
    'absent' AS second_drop,
    count(*) AS rows_in_files
FROM stored_ticks
