-- The missed visits of 2024 that would have taken their worker under 75 percent, one at a time.
WITH RECURSIVE misses AS MATERIALIZED (
    SELECT *, total_visits - done_visits AS miss_no
    FROM ({{running_attendance}})
    WHERE visit_id IN (SELECT visit_id FROM visits WHERE done IS NOT TRUE)
), decided (worker_id, miss_no, kept, refused) AS (
    SELECT DISTINCT worker_id, 0::BIGINT, 0, false FROM misses
    UNION ALL
    SELECT worker_id, miss_no, kept + (NOT refused)::INT, refused
    FROM (SELECT misses.*, kept, 100 * done_visits < 75 * (done_visits + kept + 1) AS refused
          FROM decided JOIN misses USING (worker_id)
          WHERE misses.miss_no = decided.miss_no + 1)
)
SELECT worker_id, visit_id, visit_date, done_visits + kept AS total_visits, done_visits
FROM decided JOIN misses USING (worker_id, miss_no)
WHERE refused
