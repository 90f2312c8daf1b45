-- Runs of at least three missed visits. Within a run, the two row numbers keep their distance.
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY worker_id ORDER BY visit_date, visit_id)
           - row_number() OVER (PARTITION BY worker_id, done IS TRUE ORDER BY visit_date, visit_id)
               AS run
    FROM visits
    WHERE worker_id IS NOT NULL AND visit_date <= DATE '2024-12-02'
)
SELECT worker_id, first(visit_id ORDER BY visit_date, visit_id) AS first_visit_id,
       min(visit_date) AS first_date, max(visit_date) AS last_date, count(*) AS missed_visits
FROM numbered
WHERE done IS NOT TRUE
GROUP BY worker_id, run
HAVING count(*) >= 3
