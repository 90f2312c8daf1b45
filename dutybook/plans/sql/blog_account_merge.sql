-- What becomes of every person, address and distinct author link when duplicates are merged.
WITH duplicates AS (
    SELECT later.person_id, survivor_id, (rtrim(kind, ' ') = 'L') IS TRUE AS to_reader
    FROM ({{duplicate_accounts}}) AS later JOIN people ON people.person_id = survivor_id
), links AS (
    SELECT DISTINCT * FROM authorship LEFT JOIN duplicates USING (person_id)
), decided (source_table, row_id, post_id, person_id, survivor_id, if_duplicate) AS (
    SELECT 'people', person_id, NULL::BIGINT, person_id, survivor_id, 'merged'
    FROM people LEFT JOIN duplicates USING (person_id)
    UNION ALL
    SELECT 'addresses', address_id, NULL, person_id, survivor_id, if(to_reader, 'moved', 'refused')
    FROM addresses LEFT JOIN duplicates USING (person_id)
    UNION ALL
    SELECT 'authorship', person_id, post_id, person_id, survivor_id,
           CASE WHEN to_reader OR post_id IS NULL THEN 'refused'
                WHEN EXISTS (
                    SELECT 1 FROM links AS other
                    WHERE other.post_id = links.post_id AND other.person_id < links.person_id
                      AND coalesce(other.survivor_id, other.person_id) = links.survivor_id)
                    THEN 'merged'
                ELSE 'moved'
           END
    FROM links
)
SELECT source_table, row_id, post_id, if(survivor_id IS NULL, 'kept', if_duplicate) AS outcome,
       if(outcome = 'refused', NULL, coalesce(survivor_id, person_id)) AS new_person_id
FROM decided
