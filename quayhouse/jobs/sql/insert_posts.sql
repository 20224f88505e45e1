SELECT id, userid, title, body, batch_id FROM posts WHERE id IS NOT NULL
