-- Every text that is too long and every amount that overflows.
WITH texts (source_table, row_id, entry) AS (
    SELECT 'roster', member_id,
           unnest([('full_name', full_name, 100), ('passcode', passcode, 100),
                   ('tax_id', tax_id, 11)])
    FROM roster
    UNION ALL
    SELECT 'people', person_id,
           unnest([('full_name', full_name, 100), ('passcode', passcode, 100), ('kind', kind, 1),
                   ('email', email, 100)])
    FROM people
    UNION ALL
    SELECT 'posts', post_id, ('title', title, 100) FROM posts
    UNION ALL
    SELECT 'addresses', address_id,
           unnest([('district', district, 100), ('street', street, 100), ('house_no', house_no, 5),
                   ('postcode', postcode, 10)])
    FROM addresses
    UNION ALL
    SELECT 'homes', home_id,
           unnest([('city', city, 100), ('district', district, 100), ('street', street, 100),
                   ('unit_label', unit_label, 100), ('home_size', home_size, 10)])
    FROM homes
    UNION ALL
    SELECT 'prices', price_id, ('home_size', home_size, 10) FROM prices
)
SELECT source_table, row_id, entry[1] AS col_name, 'too_long' AS rule_name,
       length(rtrim(entry[2], ' '))::INT AS text_length
FROM texts
WHERE text_length > entry[3]
UNION ALL
SELECT 'visits', visit_id, 'paid', 'overflow', NULL FROM visits WHERE abs(paid) >= 100000000
UNION ALL
SELECT 'prices', price_id, 'price', 'overflow', NULL FROM prices WHERE abs(price) >= 100000000
