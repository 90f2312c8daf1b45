-- The distinct attempts that name an email but give nobody's credentials.
SELECT DISTINCT attempt_id, attempted_at, email
FROM login_attempts ANTI JOIN people USING (email, passcode)
WHERE email IS NOT NULL
