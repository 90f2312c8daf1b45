-- Every version of every visit.
WITH writes AS (
    SELECT visit_id, NULL AS change_id, 'I' AS op, worker_id, home_id, visit_date, done, paid
    FROM visits
    UNION
    SELECT visit_id, change_id, op, worker_id, home_id, visit_date, done, paid FROM visit_changes
)
SELECT visit_id, (count(*) FILTER (op <> 'D') OVER in_order)::INT AS version_no,
       change_id AS from_change_id, lead(change_id) OVER in_order AS to_change_id,
       worker_id, home_id, visit_date, done, paid
FROM writes
WINDOW in_order AS (PARTITION BY visit_id ORDER BY change_id NULLS FIRST)
QUALIFY op <> 'D'
