-- The homes of each cohort that were served in each month.
WITH served AS (
    SELECT home_id, visit_date,
           date_trunc('month', min(visit_date) OVER (PARTITION BY home_id))::DATE AS cohort_month
    FROM visits
    WHERE done AND home_id IS NOT NULL AND visit_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT home_id) AS cohort_homes FROM served GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, visit_date)::INT AS months_since,
       count(DISTINCT home_id) AS active_homes, cohort_homes,
       100 * active_homes / cohort_homes AS retained_pct
FROM served JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_homes
