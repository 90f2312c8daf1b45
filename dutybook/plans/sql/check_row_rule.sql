-- Visits that are not done or have a negative payment.
SELECT visit_id, done, paid, (paid < 0) IS TRUE AS negative_paid
FROM visits
WHERE NOT done OR paid < 0
