-- Each accepted worker's attendance, and the visit that removed them.
WITH good_members AS ({{accepted_members}}), good_visits AS ({{accepted_visits}})
SELECT * FROM (
    WITH roster AS (FROM good_members), visits AS (FROM good_visits)
    SELECT worker_id, full_name, rate.total_visits, rate.done_visits, rate_pct,
           breach.visit_id AS removed_at_visit_id
    FROM ({{attendance_rate}}) AS rate
    LEFT JOIN ({{attendance_breaches}}) AS breach USING (worker_id)
    JOIN roster ON member_id = worker_id
)
