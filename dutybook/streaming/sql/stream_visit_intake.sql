-- Visits per day of recording and outcome.
WITH offered AS (FROM visits)
SELECT recorded_at::DATE AS recorded_on, coalesce(fault, 'accepted') AS outcome,
       count(*) AS visit_count
FROM ({{visit_faults}})
GROUP BY ALL
