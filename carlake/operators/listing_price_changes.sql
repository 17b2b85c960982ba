-- Per listing landed at two or more times: first and last price and days on market.
WITH landings AS (
  SELECT DISTINCT listing_id, vin, ingested_at,
         CASE WHEN coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(price AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(daysonmarket, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(daysonmarket, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END AS days
  FROM car_listings
)
SELECT listing_id, vin, count(*) AS landings,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       first(price ORDER BY ingested_at) AS first_price,
       first(price ORDER BY ingested_at DESC) AS last_price,
       first(price ORDER BY ingested_at DESC) - first(price ORDER BY ingested_at) AS price_change,
       first(days ORDER BY ingested_at) AS first_daysonmarket,
       first(days ORDER BY ingested_at DESC) AS last_daysonmarket
FROM landings
GROUP BY listing_id, vin
HAVING count(*) >= 2
