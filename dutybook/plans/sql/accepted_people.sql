-- The people that a load accepts.
SELECT *
FROM people
WHERE length(rtrim(full_name, ' ')) <= 100
  AND length(rtrim(passcode, ' ')) <= 100
  AND rtrim(kind, ' ') IN ('L', 'A')
  AND (email IS NULL OR length(rtrim(email, ' ')) <= 100)
QUALIFY email IS NULL OR person_id = min(person_id) OVER (PARTITION BY email)
