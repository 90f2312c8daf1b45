-- Every worker's attendance in 2024.
SELECT member_id AS worker_id, count(visit_id) AS total_visits,
       count(*) FILTER (done) AS done_visits,
       coalesce(100 * done_visits / nullif(total_visits, 0), 0) AS rate_pct
FROM roster LEFT JOIN visits ON visits.worker_id = member_id AND year(visit_date) = 2024
WHERE member_kind = 'worker'
GROUP BY member_id
