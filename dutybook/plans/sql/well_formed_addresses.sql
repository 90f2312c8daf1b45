-- The addresses whose fields are all null or short enough.
SELECT *
FROM addresses
WHERE (length(rtrim(district, ' ')) > 100
       OR length(rtrim(street, ' ')) > 100
       OR length(rtrim(house_no, ' ')) > 5
       OR length(rtrim(postcode, ' ')) > 10) IS NOT TRUE
