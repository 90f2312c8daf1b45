-- Kinds of person and sizes of home that are not on their lists.
SELECT 'people' AS source_table, person_id AS row_id, kind AS bad_value
FROM people
WHERE rtrim(kind, ' ') NOT IN ('L', 'A')
UNION ALL
SELECT 'homes', home_id, home_size FROM homes WHERE home_size NOT IN ('pequena', 'media', 'grande')
UNION ALL
SELECT 'prices', price_id, home_size
FROM prices
WHERE home_size NOT IN ('pequena', 'media', 'grande')
