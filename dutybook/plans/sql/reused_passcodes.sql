-- The people who share a passcode.
SELECT person_id, min(person_id) OVER same AS first_person_id, count(*) OVER same AS holders
FROM people
WHERE passcode IS NOT NULL
WINDOW same AS (PARTITION BY passcode)
QUALIFY holders > 1
