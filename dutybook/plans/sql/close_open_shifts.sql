-- All shifts, with those that a listed employee left open closed.
WITH marked AS (
    SELECT *, clock_out IS NULL AND EXISTS (
               FROM roster WHERE member_id = employee_id AND member_kind = 'employee') AS updated
    FROM shifts
)
SELECT * REPLACE (if(updated, TIMESTAMP '2024-12-02 12:00:00', clock_out) AS clock_out)
FROM marked
