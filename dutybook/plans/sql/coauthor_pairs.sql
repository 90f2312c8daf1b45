-- Every two people with a known post in common.
WITH links AS (SELECT DISTINCT * FROM authorship)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS common_posts,
       max(published_at) AS last_published_at
FROM links AS a JOIN links AS b USING (post_id) JOIN posts USING (post_id)
WHERE a.person_id < b.person_id
GROUP BY ALL
