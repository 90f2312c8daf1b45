-- Every null in a required column.
WITH findings (source_table, row_id, col_names) AS (
    SELECT 'roster', member_id,
           [if(full_name IS NULL, 'full_name', NULL),
            if(passcode IS NULL AND member_kind = 'employee', 'passcode', NULL),
            if(tax_id IS NULL AND member_kind IN ('worker', 'owner'), 'tax_id', NULL)]
    FROM roster
    UNION ALL
    SELECT 'posts', post_id,
           [if(title IS NULL, 'title', NULL),
            if(is_shared IS NULL AND NOT list_contains(left_out, 'is_shared'), 'is_shared', NULL)]
    FROM posts
), nulls AS (
    SELECT 'people' AS source_table, person_id AS row_id,
           COLUMNS(['full_name', 'passcode', 'kind']) IS NULL
    FROM people
    UNION ALL BY NAME
    SELECT 'homes' AS source_table, home_id AS row_id,
           COLUMNS(['owner_id', 'city', 'district', 'street', 'house_no', 'home_size']) IS NULL
    FROM homes
    UNION ALL BY NAME
    SELECT 'prices' AS source_table, price_id AS row_id,
           COLUMNS(['home_size', 'price', 'valid_from']) IS NULL
    FROM prices
    UNION ALL BY NAME
    SELECT 'visits' AS source_table, visit_id AS row_id,
           COLUMNS(['worker_id', 'home_id', 'visit_date', 'done', 'paid']) IS NULL
    FROM visits
)
SELECT source_table, row_id, unnest([name FOR name IN col_names IF name IS NOT NULL]) AS col_name
FROM findings
UNION ALL
SELECT source_table, row_id, col_name
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (source_table, row_id)) INTO NAME col_name VALUE is_null)
WHERE is_null
