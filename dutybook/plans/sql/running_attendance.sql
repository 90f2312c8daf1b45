-- The worker's counts for 2024 just after each visit of that year was written.
SELECT worker_id, visit_id, visit_date,
       count(*) OVER so_far AS total_visits, count(*) FILTER (done) OVER so_far AS done_visits
FROM visits
WHERE year(visit_date) = 2024 AND worker_id IS NOT NULL
WINDOW so_far AS (PARTITION BY worker_id ORDER BY visit_id)
