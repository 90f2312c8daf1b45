-- The visits of the requests for a number of visits.
SELECT * EXCLUDE (plan_kind) FROM ({{requested_visits}}) WHERE plan_kind = 'count'
