-- Each accepted employee's totals after the backfill.
WITH employees AS (
    SELECT member_id AS employee_id, full_name
    FROM roster
    WHERE member_kind = 'employee'
      AND length(rtrim(full_name, ' ')) <= 100
      AND length(rtrim(passcode, ' ')) <= 100
), added AS (
    SELECT employee_id
    FROM employees LEFT JOIN shifts USING (employee_id)
    WHERE clock_in IS NULL
), backfilled AS (
    SELECT employee_id, clock_in, false AS is_new,
           CASE WHEN clock_out IS NULL AND employee_id IN (FROM added)
                THEN TIMESTAMP '2024-12-02 12:00:00' ELSE clock_out END AS clock_out
    FROM shifts
    UNION ALL
    SELECT employee_id, TIMESTAMP '2024-12-02 04:00:00', true, TIMESTAMP '2024-12-02 12:00:00'
    FROM added
)
SELECT employee_id, full_name,
       count(*) FILTER (is_new) AS added_shifts,
       sum(epoch_us(clock_out) - epoch_us(clock_in))::BIGINT AS worked_us,
       count(*) FILTER (clock_out IS NULL) AS open_shifts
FROM employees JOIN backfilled USING (employee_id)
GROUP BY ALL
