WITH latest AS (
  SELECT DISTINCT ON (listing_id) * FROM car_listings ORDER BY listing_id, ingested_at DESC
), cars AS (
  SELECT listing_id,
         lower(regexp_replace(make_name, '[^a-zA-Z0-9\s]', '', 'g')) AS make_name,
         lower(regexp_replace(model_name, '[^a-zA-Z0-9\s]', '', 'g')) AS model_name,
         TRY_CAST(trim(year, E' \t\n\r\f\v') AS INT) AS year, TRY_CAST(price AS DOUBLE) AS price
  FROM latest
  WHERE regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(year, '\s*[+-]?[0-9]+\s*')
    AND make_name IS NOT NULL AND model_name IS NOT NULL
), priced AS (
  SELECT * FROM cars WHERE price > 0
), medians AS (
  SELECT make_name, model_name, year, count(*) AS peers, median(price) AS median_price
  FROM priced GROUP BY ALL
)
SELECT listing_id, make_name, model_name, year, price, peers, median_price, price / median_price AS price_ratio
FROM priced JOIN medians USING (make_name, model_name, year)
