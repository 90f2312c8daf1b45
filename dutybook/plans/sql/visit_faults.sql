-- The rows of "offered" with the first rule on a visit's own values that they break, or null.
SELECT *,
       CASE WHEN worker_id IS NULL OR home_id IS NULL OR visit_date IS NULL OR done IS NULL
                 OR paid IS NULL THEN 'not_null'
            WHEN paid < 0 OR paid >= 100000000 THEN 'paid_range'
            WHEN worker_id NOT IN (SELECT member_id FROM roster WHERE member_kind = 'worker')
                THEN 'unknown_worker'
            WHEN home_id NOT IN (SELECT home_id FROM homes) THEN 'unknown_home'
       END AS fault
FROM offered
