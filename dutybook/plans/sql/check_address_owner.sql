-- Addresses that don't belong to a reader.
SELECT address_id, addresses.person_id,
       CASE WHEN addresses.person_id IS NULL THEN 'no_person'
            WHEN people.person_id IS NULL THEN 'unknown_person'
            ELSE 'not_reader' END AS reason
FROM addresses LEFT JOIN people USING (person_id)
WHERE rtrim(kind, ' ') IS DISTINCT FROM 'L'
