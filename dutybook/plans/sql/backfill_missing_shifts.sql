-- All shifts after each missing clock-in has been made good with eight hours.
WITH added AS (
    SELECT member_id
    FROM roster LEFT JOIN shifts ON employee_id = member_id
    WHERE member_kind = 'employee' AND clock_in IS NULL
)
SELECT shift_id, employee_id, clock_in,
       CASE WHEN clock_out IS NULL AND employee_id IN (FROM added)
            THEN TIMESTAMP '2024-12-02 12:00:00' ELSE clock_out END AS clock_out,
       false AS is_new
FROM shifts
UNION ALL
SELECT (SELECT coalesce(max(shift_id), 0) FROM shifts) + row_number() OVER (ORDER BY member_id),
       member_id, TIMESTAMP '2024-12-02 04:00:00', TIMESTAMP '2024-12-02 12:00:00', true
FROM added
