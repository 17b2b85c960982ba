-- Per cell of the SQL report: listings, mean whole-dollar price, top power.
WITH accepted AS (
  SELECT model_name, price,
         CAST(power AS DOUBLE) AS horsepower,
         CASE WHEN coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false)
              THEN trunc(TRY_CAST(price AS DOUBLE)) END AS price_int,
         CAST(floor(ln(CAST(power AS DOUBLE)) / ln(1.1)) AS BIGINT) AS bin_hp,
         CAST(floor(ln(CAST(engine_displacement AS DOUBLE)) / ln(1.1)) AS BIGINT) AS bin_disp
  FROM listing_store
  WHERE (power > 0 AND NOT isnan(power)) AND (engine_displacement > 0 AND NOT isnan(engine_displacement))
    AND price IS NOT NULL
)
SELECT bin_hp, bin_disp,
       count(*) AS listings,
       avg(price_int) AS avg_price,
       max(horsepower) AS max_horsepower
FROM accepted
GROUP BY bin_hp, bin_disp
