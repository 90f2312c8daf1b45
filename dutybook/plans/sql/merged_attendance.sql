-- Attendance in 2024 after the whole change feed, for every worker with a visit that year.
SELECT worker_id, count(*) AS total_visits, count(*) FILTER (done) AS done_visits,
       100 * done_visits / total_visits AS rate_pct,
       100 * done_visits < 75 * total_visits AS below_threshold
FROM ({{merge_visit_changes}})
WHERE year(visit_date) = 2024 AND worker_id IS NOT NULL
GROUP BY worker_id
