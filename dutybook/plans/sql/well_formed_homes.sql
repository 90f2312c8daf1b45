-- The homes whose own values break no rule.
SELECT *
FROM ({{load_homes}})
WHERE home_size IN ('pequena', 'media', 'grande')
  AND house_no IS NOT NULL
  AND length(rtrim(city, ' ')) <= 100
  AND length(rtrim(district, ' ')) <= 100
  AND length(rtrim(street, ' ')) <= 100
  AND (unit_label IS NULL OR length(rtrim(unit_label, ' ')) <= 100)
