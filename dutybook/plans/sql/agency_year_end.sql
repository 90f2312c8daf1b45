-- Each accepted worker's visits after the load and after the valid changes, whether the year's
-- attendance removes them, and the visits that their requests add if it doesn't.
WITH workers AS (
    SELECT member_id AS worker_id FROM ({{accepted_members}}) WHERE member_kind = 'worker'
), good_homes AS ({{accepted_homes}}),
loaded AS ({{accepted_visits}}),
winning AS (
    SELECT DISTINCT * FROM visit_changes
    WHERE op = 'D'
       OR worker_id IN (FROM workers) AND home_id IN (SELECT home_id FROM good_homes)
          AND visit_date IS NOT NULL AND done IS NOT NULL AND paid >= 0 AND paid < 100000000
    QUALIFY change_id = max(change_id) OVER (PARTITION BY visit_id)
), merged AS (
    SELECT worker_id, visit_date, done FROM loaded ANTI JOIN winning USING (visit_id)
    UNION ALL
    SELECT worker_id, visit_date, done FROM winning WHERE op <> 'D'
), tested AS (
    SELECT * FROM merged WHERE year(visit_date) = 2024
), requested AS (
    SELECT * FROM ({{requested_visits}}) SEMI JOIN good_homes USING (home_id)
), counted AS (
    SELECT worker_id,
           (SELECT count(*) FROM loaded WHERE worker_id = workers.worker_id) AS loaded_visits,
           (SELECT count(*) FROM merged WHERE worker_id = workers.worker_id) AS merged_visits,
           (SELECT count(*) FROM tested WHERE worker_id = workers.worker_id) AS total_visits,
           (SELECT count(*) FROM tested WHERE worker_id = workers.worker_id AND done) AS done_visits
    FROM workers
)
SELECT *, 100 * done_visits < 75 * total_visits AS removed,
       if(removed, 0, (SELECT count(*) FROM requested WHERE worker_id = counted.worker_id))
           AS booked_visits
FROM counted
