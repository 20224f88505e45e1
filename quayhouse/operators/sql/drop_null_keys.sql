SELECT * FROM posts WHERE id IS NOT NULL
