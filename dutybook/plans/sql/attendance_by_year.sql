-- Every worker's attendance in 2023, 2024 and 2025.
WITH asked AS (
    SELECT member_id, unnest([2023, 2024, 2025]) AS visit_year
    FROM roster
    WHERE member_kind = 'worker'
)
SELECT member_id AS worker_id, visit_year, 100 * count(*) FILTER (done) / count(*) AS rate_pct
FROM asked LEFT JOIN visits ON visits.worker_id = member_id AND year(visit_date) = visit_year
GROUP BY member_id, visit_year
