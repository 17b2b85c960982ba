-- Cleaned name, text and engine columns of every raw listing row.
SELECT listing_id, ingested_at, vin, year,
       lower(regexp_replace(city, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS city,
       lower(regexp_replace(make_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS make_name,
       lower(regexp_replace(model_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS model_name,
       lower(regexp_replace(description, '[^a-zA-Z0-9_ \t\n\x0B\f\r]', '', 'g')) AS description,
       TRY_CAST(regexp_extract(engine_cylinders, '([0-9]+)', 1) AS INTEGER) AS engine_cylinders,
       TRY_CAST(regexp_extract(engine_displacement, '([0-9]+)', 1) AS FLOAT) AS engine_displacement,
       TRY_CAST(regexp_extract(power, '([0-9]+)([ \t\n\x0B\f\r]*[Hh][Pp]|$)', 1) AS FLOAT) AS power,
       TRY_CAST(regexp_extract(torque, '([0-9]+)([ \t\n\x0B\f\r]*[Ll]b-?[Ff]t|$)', 1) AS FLOAT) AS torque
FROM car_listings
