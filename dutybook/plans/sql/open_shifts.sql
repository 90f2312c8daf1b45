-- Employees' shifts without a clock-out, oldest first.
SELECT row_number() OVER (ORDER BY clock_in NULLS LAST, shift_id, employee_id) AS row_pos,
       shift_id, employee_id, full_name, clock_in
FROM shifts JOIN roster ON member_id = employee_id AND member_kind = 'employee'
WHERE clock_out IS NULL
