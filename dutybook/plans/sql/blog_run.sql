-- The lines of the blog's four reports over the accepted rows.
WITH good_people AS ({{accepted_people}}),
good_posts AS ({{accepted_posts}}),
good_addresses AS ({{well_formed_addresses}}),
good_links AS ({{accepted_authorship}})
SELECT * FROM (
    WITH people AS (FROM good_people),
         posts AS (FROM good_posts),
         addresses AS (FROM good_addresses),
         authorship AS (FROM good_links)
    SELECT 'directory' AS report, person_id AS row_id, details AS line_text,
           NULL::BIGINT AS author_count
    FROM ({{people_directory}})
    UNION ALL
    SELECT 'author_counts', post_id, published_on, author_count FROM ({{author_counts}})
    UNION ALL
    SELECT 'author_lists', post_id, authors, NULL FROM ({{post_authors}})
    UNION ALL
    SELECT 'logins', attempt_id, full_name, NULL FROM ({{match_credentials}})
)
