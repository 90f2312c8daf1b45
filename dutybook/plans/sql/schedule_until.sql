-- The visits of the requests that have an end date.
SELECT * EXCLUDE (plan_kind) FROM ({{requested_visits}}) WHERE plan_kind = 'until'
