-- Every post with its number of authors, newest first.
SELECT post_id, title, strftime(published_at, '%d/%m/%Y') AS published_on,
       (SELECT count(DISTINCT person_id) FROM authorship WHERE post_id = posts.post_id)
           AS author_count,
       row_number() OVER (ORDER BY published_at DESC NULLS FIRST, post_id) AS row_pos
FROM posts
