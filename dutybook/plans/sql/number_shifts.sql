-- All shifts with consecutive ids in order of clock-in.
SELECT row_number() OVER (
           ORDER BY clock_in NULLS LAST, shift_id, employee_id NULLS LAST, clock_out NULLS LAST
       ) AS new_id, *
FROM shifts
