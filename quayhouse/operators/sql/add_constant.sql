SELECT *, 'default_partition' AS partition_col FROM posts
