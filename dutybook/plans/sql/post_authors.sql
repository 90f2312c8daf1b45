-- Every post with its authors' names. The report's order depends on a collation and is left out.
SELECT post_id, title, string_agg(full_name, ', ' ORDER BY person_id) AS authors
FROM posts
LEFT JOIN (SELECT DISTINCT * FROM authorship) USING (post_id)
LEFT JOIN people USING (person_id)
GROUP BY ALL
