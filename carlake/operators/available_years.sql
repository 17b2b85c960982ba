-- Distinct integer model years of the raw listings.
SELECT DISTINCT year
FROM (SELECT CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS year FROM car_listings)
WHERE year IS NOT NULL
