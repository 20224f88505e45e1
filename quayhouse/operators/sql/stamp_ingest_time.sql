SELECT *, TIMESTAMPTZ '2024-02-01 00:00:00Z' AS ingest_time FROM posts
