-- The state that each visit's latest change leaves.
SELECT DISTINCT visit_id, change_id AS last_change_id, op = 'D' AS deleted,
       if(op = 'D', NULL, COLUMNS('^(worker_id|home_id|visit_date|done|feedback|paid)$'))
FROM visit_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY visit_id)
