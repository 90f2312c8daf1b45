-- Every visit with the price in force.
SELECT visit_id, (count(price_id) OVER (PARTITION BY visit_id))::INT AS candidates, price_id,
       price AS list_price, paid - price AS paid_diff
FROM visits
LEFT JOIN homes USING (home_id)
LEFT JOIN prices
    ON prices.home_size = homes.home_size AND price IS NOT NULL
   AND visit_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY valid_from DESC, price_id DESC) = 1
