-- Distinct employees at work at each full hour.
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', clock_in), clock_out, INTERVAL 1 HOUR)) AS hour_at
    FROM shifts
    WHERE employee_id IS NOT NULL AND clock_out > clock_in
)
SELECT hour_at, count(DISTINCT employee_id) AS on_clock
FROM hours
WHERE hour_at >= clock_in
GROUP BY ALL
