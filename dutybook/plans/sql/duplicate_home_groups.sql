-- Homes at one door whose streets are a chain of at most two edits apart.
-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per character.
WITH RECURSIVE cleaned AS (
    SELECT home_id,
           regexp_replace(
               translate(trim(coalesce(COLUMNS('city|district|street|unit|house_no'), ''), ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               ' +', ' ', 'g')
    FROM homes
), neighbours AS (
    SELECT a.home_id, b.home_id AS other_id,
           string_split(a.street, '') AS one, string_split(b.street, '') AS other,
           list_sort(list_distinct(one || other)) AS alphabet
    FROM cleaned AS a JOIN cleaned AS b USING (city, district, house_no, unit_label)
    WHERE '' NOT IN (city, district, house_no, a.street, b.street) AND a.home_id <> b.home_id
), matches AS (
    SELECT home_id, other_id
    FROM neighbours
    WHERE levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                      array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')) <= 2
), labels (home_id, label) AS (
    SELECT home_id, home_id FROM matches
    UNION
    SELECT other_id, label FROM labels JOIN matches USING (home_id) WHERE label < other_id
)
SELECT home_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM labels
GROUP BY home_id
