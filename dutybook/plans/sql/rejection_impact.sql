-- The rejected workers, owners and homes, with the otherwise good visits that fall with each.
WITH good_members AS ({{accepted_members}}),
well_formed_homes AS ({{well_formed_homes}}),
lost AS (
    SELECT *, worker_id IN (SELECT member_id FROM good_members WHERE member_kind = 'worker')
               AS has_worker
    FROM visits ANTI JOIN ({{accepted_visits}}) USING (visit_id)
    WHERE worker_id IS NOT NULL AND home_id IS NOT NULL AND visit_date IS NOT NULL
      AND done IS NOT NULL AND paid >= 0 AND paid < 100000000
), blamed (source_table, row_id, recoverable) AS (
    SELECT 'workers', member_id, home_id IN (SELECT home_id FROM ({{accepted_homes}}))
    FROM lost JOIN roster ON member_id = worker_id AND member_kind = 'worker'
    WHERE NOT has_worker
    UNION ALL
    SELECT if(member_id IS NULL, 'homes', 'owners'), coalesce(member_id, home_id),
           member_id IS NOT NULL OR homes.owner_id IS NULL OR homes.owner_id NOT IN (
               SELECT member_id FROM roster ANTI JOIN good_members USING (member_id)
               WHERE member_kind = 'owner')
    FROM lost
    JOIN homes USING (home_id)
    LEFT JOIN well_formed_homes AS good USING (home_id)
    LEFT JOIN roster ON member_id = good.owner_id AND member_kind = 'owner'
    WHERE has_worker
)
SELECT source_table, row_id, count(*) AS lost_visits,
       count(*) FILTER (recoverable) AS recoverable_visits
FROM blamed GROUP BY ALL
