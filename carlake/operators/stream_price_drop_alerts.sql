WITH sightings AS (
  SELECT DISTINCT listing_id, ingested_at, CAST(price AS DOUBLE) AS price
  FROM (SELECT * FROM car_listings WHERE regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?')) WHERE CAST(price AS DOUBLE) > 0
), pairs AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS old_price FROM sightings
)
SELECT listing_id, ingested_at AS dropped_at, old_price, price AS new_price FROM pairs WHERE price < old_price
