-- Author links with an incomplete or repeated key.
SELECT *, if(person_id IS NULL OR post_id IS NULL, 'null_key', 'repeated_key') AS rule_name
FROM authorship
QUALIFY rule_name = 'null_key' OR count(*) OVER (PARTITION BY person_id, post_id) > 1
