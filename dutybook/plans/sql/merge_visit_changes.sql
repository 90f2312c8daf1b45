-- The visits after the latest change to each.
SELECT visit_id, worker_id, home_id, visit_date, done, feedback, paid,
       NULL::BIGINT AS last_change_id
FROM visits ANTI JOIN visit_changes USING (visit_id)
UNION ALL
SELECT DISTINCT visit_id, worker_id, home_id, visit_date, done, feedback, paid, change_id
FROM visit_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY visit_id) AND op <> 'D'
