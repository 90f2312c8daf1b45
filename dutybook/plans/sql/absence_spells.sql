-- Gaps between an employee's days at work that hold a weekday.
WITH present AS (
    SELECT DISTINCT employee_id, clock_in::DATE AS work_day
    FROM shifts
    WHERE employee_id IS NOT NULL AND clock_in IS NOT NULL
), gaps AS (
    SELECT employee_id, work_day + 1 AS first_day,
           lead(work_day) OVER (PARTITION BY employee_id ORDER BY work_day) - 1 AS last_day
    FROM present
), absent AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS absent_on FROM gaps
)
SELECT employee_id, first_day, last_day, count(*)::INT AS weekdays
FROM absent
WHERE isodow(absent_on) <= 5
GROUP BY ALL
