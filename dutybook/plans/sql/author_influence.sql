-- Twenty iterations of PageRank over coauthors, weighted by common posts.
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM authorship
), shares AS (
    SELECT a.person_id AS giver, b.person_id AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.person_id) AS portion
    FROM links AS a JOIN links AS b USING (post_id)
    WHERE a.person_id <> b.person_id
    GROUP BY a.person_id, b.person_id
), scores (iteration, person_id, coauthors, score) AS (
    SELECT 0, giver, count(*), 1::DOUBLE FROM shares GROUP BY giver
    UNION ALL
    SELECT iteration + 1, taker, count(*), 0.15 + 0.85 * sum(score * portion)
    FROM scores JOIN shares ON giver = person_id
    WHERE iteration < 20
    GROUP BY iteration, taker
)
SELECT person_id, coauthors, score FROM scores WHERE iteration = 20
