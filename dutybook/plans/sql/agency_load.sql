-- Every row offered to the agency, and whether a load accepts it.
SELECT 'roster' AS source_table, member_id AS row_id,
       member_id IN (SELECT member_id FROM ({{accepted_members}})) AS accepted
FROM roster
WHERE member_kind IN ('worker', 'owner')
UNION ALL
SELECT 'homes', home_id, home_id IN (SELECT home_id FROM ({{accepted_homes}})) FROM homes
UNION ALL
SELECT 'prices', price_id,
       (home_size IN ('pequena', 'media', 'grande')
        AND valid_from IS NOT NULL AND abs(price) < 100000000) IS TRUE
FROM prices
UNION ALL
SELECT 'visits', visit_id, visit_id IN (SELECT visit_id FROM ({{accepted_visits}})) FROM visits
