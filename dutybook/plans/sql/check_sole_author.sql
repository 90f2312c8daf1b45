-- Posts that are not shared but have several authors.
SELECT post_id, count(DISTINCT person_id) AS author_count, min(person_id) AS first_person_id
FROM authorship JOIN posts USING (post_id)
WHERE is_shared IS NOT TRUE
GROUP BY post_id
HAVING author_count > 1
