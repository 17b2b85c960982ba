WITH latest AS (
  SELECT DISTINCT ON (listing_id) * FROM car_listings ORDER BY listing_id, ingested_at DESC
), cars AS (
  SELECT listing_id,
         lower(regexp_replace(make_name, '[^a-zA-Z0-9\s]', '', 'g')) AS make_name,
         lower(regexp_replace(model_name, '[^a-zA-Z0-9\s]', '', 'g')) AS model_name,
         TRY_CAST(trim(year, E' \t\n\r\f\v') AS INT) AS year, TRY_CAST(price AS DOUBLE) AS price,
         coalesce(list_distinct(regexp_extract_all(major_options, '''([^'']*)''', 1)), []) AS options
  FROM latest
  WHERE regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(year, '\s*[+-]?[0-9]+\s*')
    AND make_name IS NOT NULL AND model_name IS NOT NULL
), priced AS (
  SELECT * FROM cars WHERE price > 0 AND year IS NOT NULL
), names AS (
  SELECT DISTINCT make_name, model_name, year, unnest(options) AS option_name FROM priced
), cells AS (
  SELECT option_name, make_name, model_name, year,
         count(*) FILTER (list_contains(options, option_name)) AS n, count(*) AS everything,
         sum(price) FILTER (list_contains(options, option_name)) AS price_sum,
         avg(price) FILTER (NOT list_contains(options, option_name)) AS without
  FROM names JOIN priced USING (make_name, model_name, year) WHERE option_name <> '' GROUP BY ALL
), sums AS (
  SELECT option_name, CAST(sum(n) AS BIGINT) AS listings,
         CAST(coalesce(sum(n) FILTER (n < everything), 0) AS BIGINT) AS compared,
         sum(price_sum) FILTER (n < everything) AS with_sum, sum(n * without) FILTER (n < everything) AS without_sum
  FROM cells GROUP BY option_name
)
SELECT option_name, listings, compared, with_sum / compared AS price_with, without_sum / compared AS price_without,
       with_sum / without_sum AS price_ratio
FROM sums
