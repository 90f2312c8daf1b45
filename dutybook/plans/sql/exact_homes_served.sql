-- Visits and distinct homes per city and month or year, counted instead of estimated.
WITH spanned AS (
    SELECT *, unnest(['month', 'year']) AS span
    FROM visits JOIN homes USING (home_id)
    WHERE done AND visit_date IS NOT NULL AND city IS NOT NULL
)
SELECT city, span, date_trunc(span, visit_date)::DATE AS span_start, count(*) AS visit_count,
       count(DISTINCT home_id) AS homes
FROM spanned
GROUP BY ALL
