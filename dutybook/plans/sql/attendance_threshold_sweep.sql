-- The workers that each threshold and minimum would remove.
WITH prefixes AS (
    SELECT *, visit_id = max(visit_id) OVER (PARTITION BY worker_id) AS is_whole
    FROM ({{running_attendance}})
), settings AS (
    SELECT threshold::INT AS threshold, unnest([1, 5, 10, 20]) AS min_visits
    FROM range(50, 100, 5) AS steps (threshold)
)
SELECT threshold, min_visits, count(*) FILTER (is_whole) AS final_failures,
       count(DISTINCT worker_id) AS running_failures
FROM settings
LEFT JOIN prefixes ON total_visits >= min_visits AND 100 * done_visits < threshold * total_visits
GROUP BY ALL
