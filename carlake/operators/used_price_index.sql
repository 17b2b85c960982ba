WITH cars AS (
  SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month,
         lower(regexp_replace(make_name, '[^a-zA-Z0-9\s]', '', 'g')) AS make_name,
         lower(regexp_replace(model_name, '[^a-zA-Z0-9\s]', '', 'g')) AS model_name,
         TRY_CAST(trim(year, E' \t\n\r\f\v') AS INT) AS year, TRY_CAST(price AS DOUBLE) AS price
  FROM (SELECT DISTINCT ON (listing_id, ingested_at) * FROM car_listings)
  WHERE regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(year, '\s*[+-]?[0-9]+\s*')
    AND make_name IS NOT NULL AND model_name IS NOT NULL
), cells AS (
  SELECT month, make_name, model_name, year, avg(price) AS price, count(*) AS n FROM cars WHERE price > 0 GROUP BY ALL
), months AS (
  SELECT month, sum(n) AS listings, lag(month) OVER (ORDER BY month) AS before FROM cells GROUP BY month
), steps AS (
  SELECT now.month, count(*) AS matched, avg(ln(now.price / old.price)) AS step
  FROM cells now JOIN months USING (month)
  JOIN cells old ON old.month = before AND old.make_name = now.make_name AND old.model_name = now.model_name AND old.year = now.year
  GROUP BY now.month
)
SELECT month, CAST(listings AS BIGINT) AS listings, coalesce(matched, 0) AS matched_cells,
       100 * exp(sum(coalesce(step, 0)) OVER (ORDER BY month)) AS price_index
FROM months LEFT JOIN steps USING (month)
