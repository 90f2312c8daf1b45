-- The workers who stay after the change feed.
SELECT member_id AS worker_id, full_name, tax_id
FROM roster
WHERE member_kind = 'worker' AND member_id NOT IN (
    SELECT rate.worker_id
    FROM ({{merged_attendance}}) AS rate
    WHERE below_threshold
      AND EXISTS (FROM visit_changes WHERE op <> 'D' AND visit_changes.worker_id = rate.worker_id))
