-- Each worker's attendance over the 90 days up to each day with a visit.
SELECT DISTINCT worker_id, visit_date,
       count(*) OVER recent AS total_visits,
       count(*) FILTER (done) OVER recent AS done_visits,
       100 * done_visits / total_visits AS rate_pct
FROM visits
WHERE worker_id IS NOT NULL AND visit_date <= DATE '2024-12-02'
WINDOW recent AS (PARTITION BY worker_id ORDER BY visit_date RANGE INTERVAL 89 DAYS PRECEDING)
