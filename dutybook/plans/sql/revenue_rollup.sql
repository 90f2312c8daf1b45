-- Takings by year, city and home size, with subtotals.
WITH takings AS (
    SELECT *, year(visit_date)::INT AS visit_year
    FROM visits JOIN homes USING (home_id)
    WHERE done AND visit_date IS NOT NULL AND paid >= 0 AND paid < 100000000
)
SELECT (3 - grouping(visit_year) - grouping(city) - grouping(home_size))::INT AS grain,
       visit_year, city, home_size, count(*) AS visit_count,
       count(DISTINCT home_id) AS home_count, sum(paid)::DECIMAL(22, 2) AS revenue
FROM takings
GROUP BY ROLLUP (visit_year, city, home_size)
HAVING count(*) > 0
