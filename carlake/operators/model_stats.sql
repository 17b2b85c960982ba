-- Count, price range, mean price and sorted years per make and model.
WITH rows AS (
  SELECT make_name, model_name,
         CASE WHEN coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(price AS FLOAT) END AS price_f,
         CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS year_i
  FROM listing_store
  WHERE make_name IS NOT NULL AND model_name IS NOT NULL
    AND price IS NOT NULL AND year IS NOT NULL
),
stats AS (
  SELECT make_name, model_name,
         count(*) AS count,
         min(price_f) AS min_price,
         max(price_f) AS max_price,
         avg(price_f) AS avg_price,
         count(DISTINCT year_i) AS total_years,
         list_sort(list_distinct(list(year_i))) AS years_available
  FROM rows
  GROUP BY make_name, model_name
  HAVING min(price_f) IS NOT NULL AND model_name NOT IN ('true', 'false')
)
SELECT * FROM stats
