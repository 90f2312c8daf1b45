-- Summed and covered time per employee, from the number of shifts running after each punch.
WITH punches AS (
    SELECT employee_id, epoch_us(unnest([clock_in, clock_out])) AS at_us, unnest([1, -1]) AS step
    FROM shifts
    WHERE employee_id IS NOT NULL AND clock_out > clock_in
), levels AS (
    SELECT employee_id,
           sum(sum(step)) OVER in_time AS running,
           lead(at_us) OVER in_time - at_us AS lasts
    FROM punches
    GROUP BY employee_id, at_us
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY at_us)
)
SELECT employee_id,
       sum(running * lasts)::BIGINT AS gross_us,
       (sum(lasts) FILTER (running > 0))::BIGINT AS net_us,
       count(*) FILTER (running = 0) AS stretches
FROM levels
GROUP BY ALL
