-- Employees by the total length of their complete shifts.
SELECT employee_id, full_name,
       sum(epoch_us(clock_out) - epoch_us(clock_in))::BIGINT AS worked_us,
       row_number() OVER (ORDER BY worked_us DESC, employee_id) AS row_pos
FROM shifts JOIN roster ON member_id = employee_id AND member_kind = 'employee'
WHERE clock_in IS NOT NULL AND clock_out IS NOT NULL
GROUP BY employee_id, full_name
