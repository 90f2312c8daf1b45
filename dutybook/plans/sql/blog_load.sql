-- Every row offered to the blog, and whether a load accepts it.
WITH good_people AS ({{accepted_people}}),
good_addresses AS (
    SELECT address_id
    FROM ({{well_formed_addresses}}) JOIN good_people USING (person_id)
    WHERE rtrim(kind, ' ') = 'L'
)
SELECT 'people' AS source_table, person_id AS row_id, NULL::BIGINT AS post_id,
       person_id IN (SELECT person_id FROM good_people) AS accepted
FROM people
UNION ALL
SELECT 'posts', post_id, NULL, post_id IN (SELECT post_id FROM ({{accepted_posts}})) FROM posts
UNION ALL
SELECT 'addresses', address_id, NULL, address_id IN (FROM good_addresses) FROM addresses
UNION ALL
SELECT 'authorship', person_id, post_id,
       good.person_id IS NOT NULL AND row_number() OVER (PARTITION BY person_id, post_id) = 1
FROM authorship LEFT JOIN ({{accepted_authorship}}) AS good USING (person_id, post_id)
