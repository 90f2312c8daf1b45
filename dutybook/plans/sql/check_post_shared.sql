-- Author links to posts that are unknown or not shared.
SELECT person_id, authorship.post_id,
       if(posts.post_id IS NULL, 'unknown_post', 'not_shared') AS reason
FROM authorship LEFT JOIN posts USING (post_id)
WHERE is_shared IS NOT TRUE
