-- Every id that points to no parent row.
WITH pointers (source_table, row_id, col_name, missing_id, parent) AS (
    SELECT 'shifts', shift_id, 'employee_id', employee_id, 'roster employee' FROM shifts
    UNION ALL SELECT 'homes', home_id, 'owner_id', owner_id, 'roster owner' FROM homes
    UNION ALL SELECT 'visits', visit_id, 'worker_id', worker_id, 'roster worker' FROM visits
    UNION ALL SELECT 'visits', visit_id, 'home_id', home_id, 'homes' FROM visits
    UNION ALL SELECT 'addresses', address_id, 'person_id', person_id, 'people' FROM addresses
    UNION ALL SELECT 'authorship', person_id, 'person_id', person_id, 'people' FROM authorship
    UNION ALL SELECT 'authorship', person_id, 'post_id', post_id, 'posts' FROM authorship
), parents (parent, missing_id) AS (
    SELECT 'roster ' || member_kind, member_id FROM roster
    UNION ALL SELECT 'homes', home_id FROM homes
    UNION ALL SELECT 'people', person_id FROM people
    UNION ALL SELECT 'posts', post_id FROM posts
)
SELECT source_table, row_id, col_name, missing_id
FROM pointers ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
