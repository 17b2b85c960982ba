-- One row per raw row and failed rule, repeats kept.
SELECT listing_id, ingested_at, vin, 'year' AS reason FROM car_listings
WHERE NOT coalesce(regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*'), false)
UNION ALL
SELECT listing_id, ingested_at, vin, 'price' FROM car_listings
WHERE NOT coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false)
UNION ALL
SELECT listing_id, ingested_at, vin, 'make' FROM car_listings
WHERE make_name IS NULL
UNION ALL
SELECT listing_id, ingested_at, vin, 'model' FROM car_listings
WHERE model_name IS NULL OR lower(regexp_replace(model_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) IN ('true', 'false')
UNION ALL
SELECT listing_id, ingested_at, vin, 'engine' FROM car_listings
WHERE NOT coalesce(TRY_CAST(regexp_extract(power, '([0-9]+)([ \t\n\x0B\f\r]*[Hh][Pp]|$)', 1) AS FLOAT) > 0, false)
   OR NOT coalesce(TRY_CAST(regexp_extract(engine_displacement, '([0-9]+)', 1) AS FLOAT) > 0, false)
