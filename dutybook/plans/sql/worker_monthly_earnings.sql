-- Each worker's valid payments per month and so far that year.
WITH months AS (
    SELECT worker_id, date_trunc('month', visit_date)::DATE AS month_start, count(*) AS visit_count,
           count(*) FILTER (paid IS NULL OR paid < 0 OR paid >= 100000000) AS bad_payments,
           sum(if(paid >= 0 AND paid < 100000000, paid, 0))::DECIMAL(22, 2) AS earned
    FROM visits JOIN roster ON member_id = worker_id AND member_kind = 'worker'
    WHERE done AND visit_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(earned) OVER this_year)::DECIMAL(22, 2) AS earned_year_to_date
FROM months
WINDOW this_year AS (PARTITION BY worker_id, year(month_start) ORDER BY month_start)
