-- Distinct shifts per employee and week of clock-in.
SELECT employee_id, date_trunc('week', clock_in)::DATE AS week_start,
       count(clock_out) AS closed_shifts, count(*) - count(clock_out) AS open_shifts,
       coalesce(sum(epoch_us(clock_out) - epoch_us(clock_in)), 0)::BIGINT AS worked_us
FROM (SELECT DISTINCT * FROM shifts)
WHERE employee_id IS NOT NULL AND clock_in IS NOT NULL
GROUP BY ALL
