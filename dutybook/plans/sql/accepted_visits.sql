-- The visits that a load accepts.
SELECT *
FROM visits
WHERE worker_id IN (SELECT member_id FROM ({{accepted_members}}) WHERE member_kind = 'worker')
  AND home_id IN (SELECT home_id FROM ({{accepted_homes}}))
  AND visit_date IS NOT NULL AND done IS NOT NULL
  AND paid >= 0 AND paid < 100000000
