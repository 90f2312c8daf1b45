-- The number of violations that each check finds.
WITH counts (check_name, violations) AS (
    SELECT 'check_not_null', count(*) FROM ({{check_not_null}})
    UNION ALL SELECT 'check_type_bounds', count(*) FROM ({{check_type_bounds}})
    UNION ALL SELECT 'check_primary_key', count(*) FROM ({{check_primary_key}})
    UNION ALL SELECT 'check_unique', count(*) FROM ({{check_unique}})
    UNION ALL SELECT 'check_foreign_key', count(*) FROM ({{check_foreign_key}})
    UNION ALL SELECT 'check_allowed_values', count(*) FROM ({{check_allowed_values}})
    UNION ALL SELECT 'check_row_rule', count(*) FROM ({{check_row_rule}})
    UNION ALL SELECT 'check_address_owner', count(*) FROM ({{check_address_owner}})
    UNION ALL SELECT 'check_author_role', count(*) FROM ({{check_author_role}})
    UNION ALL SELECT 'check_post_shared', count(*) FROM ({{check_post_shared}})
    UNION ALL SELECT 'check_period', count(*) FROM ({{check_period}})
)
SELECT *, violations = 0 AS passed FROM counts
