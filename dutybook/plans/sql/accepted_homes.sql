-- The homes that a load accepts.
SELECT *
FROM ({{well_formed_homes}})
WHERE owner_id IN (SELECT member_id FROM ({{accepted_members}}) WHERE member_kind = 'owner')
