-- Distinct attempts per day and outcome.
WITH judged AS (
    SELECT attempted_at::DATE AS login_date, email,
           CASE WHEN EXISTS (FROM people
                             WHERE email = attempt.email AND passcode = attempt.passcode) THEN 'ok'
                WHEN EXISTS (FROM people WHERE email = attempt.email) THEN 'wrong_passcode'
                ELSE 'unknown_email' END AS outcome
    FROM (SELECT DISTINCT * FROM login_attempts) AS attempt
)
SELECT login_date, outcome, count(*) AS attempts, count(DISTINCT email) AS emails
FROM judged
GROUP BY ALL
