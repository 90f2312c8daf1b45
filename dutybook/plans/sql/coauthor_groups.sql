-- Each author with the lowest id that a chain of common posts reaches.
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM authorship WHERE person_id IS NOT NULL AND post_id IS NOT NULL
), labels (person_id, label) AS (
    SELECT person_id, person_id FROM links
    UNION
    SELECT theirs.person_id, label
    FROM labels JOIN links AS own USING (person_id) JOIN links AS theirs USING (post_id)
    WHERE label < theirs.person_id
)
SELECT person_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM labels
GROUP BY person_id
