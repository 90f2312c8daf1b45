-- Later accounts whose email differs only in case or outer spaces.
WITH keyed AS (
    SELECT person_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS email_key
    FROM people
)
SELECT person_id, min(person_id) OVER (PARTITION BY email_key) AS survivor_id, email_key,
       (SELECT count(*) FROM addresses WHERE person_id = keyed.person_id) AS address_count,
       (SELECT count(DISTINCT post_id) FROM authorship WHERE person_id = keyed.person_id)
           AS post_count
FROM keyed
WHERE email_key <> ''
QUALIFY person_id <> survivor_id
