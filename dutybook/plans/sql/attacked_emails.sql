-- The emails with more than a thousandth of all failed logins.
SELECT email, count(*) AS failures_est, (sum(count(*)) OVER ())::BIGINT AS total_failures
FROM ({{failed_logins}})
GROUP BY email
QUALIFY 1000 * failures_est > total_failures
