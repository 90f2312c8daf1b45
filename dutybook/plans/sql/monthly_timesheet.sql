-- Time worked per employee and month, with shifts split at a month's end.
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('month', clock_in), clock_out, INTERVAL 1 MONTH)) AS month_at
    FROM (SELECT DISTINCT * FROM shifts WHERE employee_id IS NOT NULL AND clock_out > clock_in)
)
SELECT employee_id, month_at::DATE AS month_start, count(*) AS shift_count,
       sum(epoch_us(least(clock_out, month_at + INTERVAL 1 MONTH))
           - epoch_us(greatest(clock_in, month_at)))::BIGINT AS worked_us
FROM pieces
GROUP BY ALL
