-- Each owner's visits, list prices and payments per month.
SELECT owner_id, date_trunc('month', visit_date)::DATE AS month_start, count(*) AS visit_count,
       count(*) - count(list_price) AS unpriced_visits,
       sum(coalesce(list_price, 0))::DECIMAL(22, 2) AS list_total,
       sum(coalesce(paid, 0))::DECIMAL(22, 2) AS paid_total,
       (list_total - paid_total)::DECIMAL(23, 2) AS balance
FROM visits
JOIN ({{visit_list_price}}) USING (visit_id)
JOIN homes USING (home_id)
JOIN roster ON member_id = owner_id AND member_kind = 'owner'
WHERE done AND visit_date IS NOT NULL
GROUP BY owner_id, month_start
