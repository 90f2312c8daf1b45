-- The changes whose op doesn't fit whether their visit existed just before.
WITH judged AS (
    SELECT *, coalesce(lag(op <> 'D') OVER (PARTITION BY visit_id ORDER BY change_id),
                       visit_id IN (SELECT visit_id FROM visits)) AS existed
    FROM (SELECT DISTINCT change_id, op, visit_id FROM visit_changes)
)
SELECT change_id, op, visit_id, if(existed, 'already_exists', 'no_such_row') AS anomaly
FROM judged
WHERE existed = (op = 'I')
