-- Whether each address belongs to a reader.
SELECT address_id, person_id, coalesce(rtrim(kind, ' ') = 'L', false) AS is_reader
FROM addresses LEFT JOIN people USING (person_id)
