-- First ten raw listings by listing number, then landing time; texts cut to 50.
SELECT substring(listing_id, 1, 50) AS listing_id, ingested_at,
       substring(vin, 1, 50) AS vin,
       substring(daysonmarket, 1, 50) AS daysonmarket,
       substring(price, 1, 50) AS price,
       substring(year, 1, 50) AS year,
       substring(engine_type, 1, 50) AS engine_type,
       substring(city, 1, 50) AS city,
       substring(make_name, 1, 50) AS make_name,
       substring(model_name, 1, 50) AS model_name,
       substring(engine_cylinders, 1, 50) AS engine_cylinders,
       substring(engine_displacement, 1, 50) AS engine_displacement,
       substring(power, 1, 50) AS power,
       substring(torque, 1, 50) AS torque,
       substring(description, 1, 50) AS description
FROM car_listings
ORDER BY TRY_CAST(listing_id AS DECIMAL(38, 0)) ASC NULLS LAST, ingested_at ASC NULLS LAST
LIMIT 10
