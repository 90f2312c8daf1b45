-- The workers and owners that a load accepts.
SELECT *
FROM roster
WHERE member_kind IN ('worker', 'owner')
  AND length(rtrim(full_name, ' ')) <= 100
  AND length(rtrim(tax_id, ' ')) <= 11
QUALIFY member_id = min(member_id) OVER (PARTITION BY member_kind, rtrim(tax_id, ' '))
