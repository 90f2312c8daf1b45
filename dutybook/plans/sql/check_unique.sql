-- Later holders of an email or a tax id.
WITH held (rule_name, row_id, held_value) AS (
    SELECT 'people_email', person_id, email FROM people
    UNION ALL
    SELECT member_kind || '_tax_id', member_id, rtrim(tax_id, ' ')
    FROM roster
    WHERE member_kind IN ('worker', 'owner')
)
SELECT rule_name, row_id, min(row_id) OVER (PARTITION BY rule_name, held_value) AS first_row_id
FROM held
WHERE held_value IS NOT NULL
QUALIFY row_id <> first_row_id
