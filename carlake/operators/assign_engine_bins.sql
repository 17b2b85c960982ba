-- Power and displacement cells of rows with a positive engine.
SELECT vin, year, make_name, model_name, price, power, engine_displacement,
       CAST(floor(ln(CAST(power AS DOUBLE)) / ln(1.1)) AS BIGINT) AS bin_hp,
       CAST(floor(ln(CAST(engine_displacement AS DOUBLE)) / ln(1.1)) AS BIGINT) AS bin_disp
FROM listing_store
WHERE (power > 0 AND NOT isnan(power)) AND (engine_displacement > 0 AND NOT isnan(engine_displacement))
