-- The ten authors with the most posts in each year.
SELECT year(published_at)::INT AS post_year,
       row_number() OVER (PARTITION BY post_year ORDER BY count(*) DESC, person_id)::INT AS row_pos,
       person_id, full_name, count(*) AS post_count
FROM (SELECT DISTINCT * FROM authorship) JOIN people USING (person_id) JOIN posts USING (post_id)
WHERE rtrim(kind, ' ') = 'A' AND published_at IS NOT NULL
GROUP BY post_year, person_id, full_name
QUALIFY row_pos <= 10
