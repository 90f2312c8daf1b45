-- Requested visits per worker and month.
SELECT worker_id, date_trunc('month', visit_date)::DATE AS month_start, count(*) AS visit_count,
       count(DISTINCT request_id) AS request_count
FROM ({{requested_visits}})
WHERE worker_id IS NOT NULL
GROUP BY ALL
