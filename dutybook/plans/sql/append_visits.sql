-- The outcome of each insert in the change feed.
WITH offered AS (SELECT DISTINCT * FROM visit_changes WHERE op = 'I')
SELECT change_id, visit_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN visits.visit_id IS NOT NULL THEN 'repeated_key'
            WHEN change_id > min(change_id) OVER same_key THEN 'repeated_key'
            ELSE 'accepted' END AS outcome
FROM ({{visit_faults}}) LEFT JOIN visits USING (visit_id, visit_date, worker_id)
WINDOW same_key AS (PARTITION BY visit_id, visit_date, worker_id, fault)
