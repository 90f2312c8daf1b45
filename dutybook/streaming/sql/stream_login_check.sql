-- Each person's distinct login attempts.
WITH tried AS (
    SELECT person_id, attempted_at, (people.passcode = attempt.passcode) IS TRUE AS succeeded
    FROM (SELECT DISTINCT * FROM login_attempts) AS attempt JOIN people USING (email)
)
SELECT person_id, count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (NOT succeeded) AS failures,
       max(attempted_at) FILTER (succeeded) AS last_success_at
FROM tried
GROUP BY ALL
