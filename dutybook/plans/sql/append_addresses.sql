-- The fate of each multi-row insert of addresses.
WITH good AS (
    SELECT address_id
    FROM ({{well_formed_addresses}}) JOIN people USING (person_id)
    WHERE rtrim(kind, ' ') = 'L'
), judged AS (
    SELECT *, address_id NOT IN (FROM good) AS is_bad FROM addresses
)
SELECT batch_id,
       count(*) AS offered_rows,
       count(*) FILTER (is_bad) AS bad_rows,
       min(address_id) FILTER (is_bad) AS first_bad_id,
       if(bool_or(is_bad), 0, count(*)) AS appended_rows
FROM judged
GROUP BY batch_id
