-- The author links that a load accepts.
SELECT DISTINCT person_id, post_id
FROM authorship
JOIN ({{accepted_people}}) USING (person_id)
JOIN ({{accepted_posts}}) USING (post_id)
WHERE rtrim(kind, ' ') = 'A' AND is_shared
