-- Each distinct login attempt with the people whose credentials it gives.
SELECT DISTINCT attempt_id, person_id, full_name, rtrim(kind, ' ') AS kind
FROM login_attempts AS attempt
JOIN people ON people.email = attempt.email AND md5(people.passcode) = md5(attempt.passcode)
