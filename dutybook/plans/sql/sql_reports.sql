-- The lines of the five reports and of the login routine, in one table.
SELECT 'hours_worked_ranking' AS report, employee_id AS row_id, full_name AS label,
       NULL::BIGINT AS ref_id, NULL::VARCHAR AS detail, worked_us AS amount,
       NULL::TIMESTAMP AS clock_in, row_pos
FROM ({{hours_worked_ranking}})
UNION ALL
SELECT 'open_shifts', employee_id, full_name, shift_id, NULL, NULL, clock_in, row_pos
FROM ({{open_shifts}})
UNION ALL
SELECT 'people_directory', person_id, full_name, NULL, details, NULL, NULL, NULL
FROM ({{people_directory}})
UNION ALL
SELECT 'author_counts', post_id, title, NULL, published_on, author_count, NULL, row_pos
FROM ({{author_counts}})
UNION ALL
SELECT 'author_lists', post_id, title, NULL, authors, NULL, NULL, NULL FROM ({{post_authors}})
UNION ALL
SELECT 'match_credentials', person_id, full_name, attempt_id, kind, NULL, NULL, NULL
FROM ({{match_credentials}})
