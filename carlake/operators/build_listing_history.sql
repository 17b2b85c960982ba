WITH sightings AS (
  SELECT DISTINCT ON (listing_id, ingested_at) listing_id, ingested_at, price, mileage, sp_id FROM car_listings
), marked AS (
  SELECT *, CASE WHEN lag(listing_id) OVER w IS NULL OR lag(price) OVER w IS DISTINCT FROM price
                   OR lag(mileage) OVER w IS DISTINCT FROM mileage OR lag(sp_id) OVER w IS DISTINCT FROM sp_id THEN 1 ELSE 0 END AS changed
  FROM sightings WINDOW w AS (PARTITION BY listing_id ORDER BY ingested_at)
), numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS BIGINT) AS version FROM marked
), versions AS (
  SELECT listing_id, version, price, mileage, sp_id, min(ingested_at) AS valid_from, count(*) AS sightings FROM numbered GROUP BY ALL
)
SELECT listing_id, version, price, mileage, sp_id, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to, sightings
FROM versions
