SELECT
    seq,
    CAST(id AS VARCHAR) AS record_key,
    coalesce(CAST(venue_id AS VARCHAR), 'default_partition') AS plain_path,
    'venue_id=' || plain_path AS named_path,
    '' AS flat_path
FROM crypto_ticks
WHERE id IS NOT NULL
