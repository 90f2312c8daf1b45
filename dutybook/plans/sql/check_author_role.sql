-- Author links whose person is a reader.
SELECT person_id, post_id
FROM authorship JOIN people USING (person_id)
WHERE rtrim(kind, ' ') = 'L'
