-- Per cleaning input column: rows, missing and unparsable values.
SELECT 'vin' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE vin IS NULL) AS null_count,
       0::BIGINT AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'daysonmarket' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE daysonmarket IS NULL) AS null_count,
       count(*) FILTER (WHERE daysonmarket IS NOT NULL AND (CASE WHEN regexp_full_match(daysonmarket, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(daysonmarket, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS null_count,
       count(*) FILTER (WHERE price IS NOT NULL AND (CASE WHEN coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 1 END) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'year' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE year IS NULL) AS null_count,
       count(*) FILTER (WHERE year IS NOT NULL AND (CASE WHEN regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'engine_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE engine_type IS NULL) AS null_count,
       0::BIGINT AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE city IS NULL) AS null_count,
       0::BIGINT AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'make_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE make_name IS NULL) AS null_count,
       0::BIGINT AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'model_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE model_name IS NULL) AS null_count,
       0::BIGINT AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'engine_cylinders' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE engine_cylinders IS NULL) AS null_count,
       count(*) FILTER (WHERE engine_cylinders IS NOT NULL AND (TRY_CAST(regexp_extract(engine_cylinders, '([0-9]+)', 1) AS INTEGER)) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'engine_displacement' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE engine_displacement IS NULL) AS null_count,
       count(*) FILTER (WHERE engine_displacement IS NOT NULL AND (TRY_CAST(regexp_extract(engine_displacement, '([0-9]+)', 1) AS FLOAT)) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'power' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE power IS NULL) AS null_count,
       count(*) FILTER (WHERE power IS NOT NULL AND (TRY_CAST(regexp_extract(power, '([0-9]+)([ \t\n\x0B\f\r]*[Hh][Pp]|$)', 1) AS FLOAT)) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'torque' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE torque IS NULL) AS null_count,
       count(*) FILTER (WHERE torque IS NOT NULL AND (TRY_CAST(regexp_extract(torque, '([0-9]+)([ \t\n\x0B\f\r]*[Ll]b-?[Ff]t|$)', 1) AS FLOAT)) IS NULL) AS unparsable_count
FROM car_listings
UNION ALL
SELECT 'description' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE description IS NULL) AS null_count,
       0::BIGINT AS unparsable_count
FROM car_listings
