-- Everyone, with a reader's addresses or a label.
WITH listed AS (
    SELECT person_id,
           string_agg(concat(district, ', ', street, ', ', house_no, ', ', postcode), '; '
                      ORDER BY address_id) AS lines
    FROM addresses
    GROUP BY person_id
)
SELECT person_id, full_name, email, rtrim(kind, ' ') AS kind,
       CASE rtrim(people.kind, ' ')
           WHEN 'L' THEN coalesce(lines, 'LEITOR - SEM ENDEREÇO CADASTRADO')
           WHEN 'A' THEN 'AUTOR - NÃO PODE TER ENDEREÇO CADASTRADO'
       END AS details
FROM people LEFT JOIN listed USING (person_id)
