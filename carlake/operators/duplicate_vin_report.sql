-- (year, vin) pairs with two or more raw rows.
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS year_i FROM car_listings
  WHERE vin IS NOT NULL
),
keyed AS (SELECT * FROM k WHERE year_i IS NOT NULL),
per_key AS (
  SELECT year_i, vin, count(*) AS rows, count(DISTINCT listing_id) AS listing_ids
  FROM keyed GROUP BY year_i, vin HAVING count(*) >= 2
),
distinct_rows AS (
  SELECT year_i, vin, count(*) AS d FROM (SELECT DISTINCT * FROM keyed) GROUP BY year_i, vin
)
SELECT p.year_i AS year, p.vin, p.rows, p.listing_ids, p.rows - d.d AS exact_repeats
FROM per_key p JOIN distinct_rows d ON p.year_i = d.year_i AND p.vin = d.vin
