-- Years found, years loaded and rows written by a full cleaning run.
WITH y AS (
  SELECT vin, CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS year FROM car_listings
),
per_year AS (
  SELECT year,
         count(*) AS raw_rows,
         count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS rows_written
  FROM y WHERE year IS NOT NULL GROUP BY year
)
SELECT count(*) AS years_found,
       count(*) FILTER (WHERE rows_written > 0) AS years_loaded,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written
FROM per_year
