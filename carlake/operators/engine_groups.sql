-- Grid report: mean price, top power and most powerful model per cell.
WITH accepted AS (
  SELECT model_name,
         CAST(power AS DOUBLE) AS horsepower,
         TRY_CAST(price AS DOUBLE) AS price,
         CAST(floor(ln(CAST(power AS DOUBLE)) / ln(1.1)) AS BIGINT) AS bin_hp,
         CAST(floor(ln(CAST(engine_displacement AS DOUBLE)) / ln(1.1)) AS BIGINT) AS bin_disp
  FROM listing_store
  WHERE model_name IS NOT NULL
    AND (power > 0 AND NOT isnan(power)) AND (engine_displacement > 0 AND NOT isnan(engine_displacement))
    AND coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false)
)
SELECT bin_hp, bin_disp,
       avg(price) AS avg_price,
       max(horsepower) AS max_horsepower,
       first(model_name ORDER BY horsepower DESC, model_name ASC) AS top_model
FROM accepted
GROUP BY bin_hp, bin_disp
