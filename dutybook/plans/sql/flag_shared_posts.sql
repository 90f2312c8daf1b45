-- Whether each author link's post is shared.
SELECT person_id, post_id, is_shared FROM authorship LEFT JOIN posts USING (post_id)
