-- Homes with their house number as an integer.
WITH parsed AS (
    SELECT *, if(regexp_full_match(house_no, ' *[+-]?[0-9]+ *'), TRY_CAST(house_no AS INT), NULL)
               AS house_int
    FROM homes
)
SELECT home_id, owner_id, city, district, street, unit_label, house_int AS house_no, home_size,
       parsed.house_no IS NOT NULL AND house_int IS NULL AS coerce_failed
FROM parsed
