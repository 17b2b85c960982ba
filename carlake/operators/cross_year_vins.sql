-- VINs under two or more integer years.
WITH y AS (
  SELECT vin, CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS year FROM car_listings WHERE vin IS NOT NULL
)
SELECT vin, list_sort(list_distinct(list(year))) AS years, count(*) AS rows
FROM y WHERE year IS NOT NULL
GROUP BY vin
HAVING count(DISTINCT year) >= 2
