-- Distinct makes among complete cleaned listings.
SELECT DISTINCT make_name
FROM listing_store
WHERE make_name IS NOT NULL AND model_name IS NOT NULL
  AND price IS NOT NULL AND year IS NOT NULL
