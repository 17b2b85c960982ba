WITH dealers AS (
  SELECT DISTINCT sp_id, ingested_at FROM car_listings WHERE sp_id IS NOT NULL
), pauses AS (
  SELECT sp_id, ingested_at AS silent_from, lead(ingested_at) OVER (PARTITION BY sp_id ORDER BY ingested_at) AS resumed_at FROM dealers
)
SELECT * FROM pauses
WHERE coalesce(resumed_at, (SELECT max(ingested_at) FROM car_listings)) > silent_from + INTERVAL 720 HOUR
