-- Make-level rollup over the groups the model report keeps.
WITH rows AS (
  SELECT make_name, model_name,
         CASE WHEN coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(price AS FLOAT) END AS price_f,
         CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS year_i
  FROM listing_store
  WHERE make_name IS NOT NULL AND model_name IS NOT NULL
    AND price IS NOT NULL AND year IS NOT NULL
),
kept AS (
  SELECT make_name, model_name FROM rows GROUP BY make_name, model_name
  HAVING min(price_f) IS NOT NULL AND model_name NOT IN ('true', 'false')
)
SELECT r.make_name,
       count(DISTINCT r.model_name) AS models,
       count(*) AS listings,
       min(r.price_f) AS min_price,
       max(r.price_f) AS max_price,
       avg(r.price_f) AS avg_price,
       count(DISTINCT r.year_i) AS total_years
FROM rows r JOIN kept k ON r.make_name = k.make_name AND r.model_name = k.model_name
GROUP BY r.make_name
