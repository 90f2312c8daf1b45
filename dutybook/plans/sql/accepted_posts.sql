-- The posts that a load accepts, with their defaults.
SELECT *
FROM ({{fill_post_defaults}})
WHERE length(rtrim(title, ' ')) <= 100 AND is_shared IS NOT NULL
