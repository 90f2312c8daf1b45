-- Runs of at least five failures on one email, each under ten minutes after the last.
WITH marked AS (
    SELECT *, (attempted_at < lag(attempted_at) OVER in_time + INTERVAL 10 MINUTES) IS NOT TRUE
               AS starts_run
    FROM ({{failed_logins}})
    WINDOW in_time AS (PARTITION BY email ORDER BY attempted_at, attempt_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY email ORDER BY attempted_at) AS run
    FROM marked
)
SELECT email, min(attempted_at) AS first_at, max(attempted_at) AS last_at, count(*) AS failures
FROM numbered
GROUP BY email, run
HAVING count(*) >= 5
