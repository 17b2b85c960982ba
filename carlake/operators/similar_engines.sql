-- For each distinct engine, the listings within ten percent on both figures.
WITH accepted AS (
  SELECT model_name, power, engine_displacement, TRY_CAST(price AS DOUBLE) AS price
  FROM listing_store
  WHERE model_name IS NOT NULL
    AND (power > 0 AND NOT isnan(power)) AND (engine_displacement > 0 AND NOT isnan(engine_displacement))
    AND coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false)
),
anchors AS (SELECT DISTINCT power, engine_displacement FROM accepted)
SELECT a.power, a.engine_displacement,
       count(*) AS listings,
       avg(m.price) AS avg_price,
       max(CAST(m.power AS DOUBLE)) AS max_horsepower,
       first(m.model_name ORDER BY m.power DESC, m.model_name ASC) AS top_model
FROM anchors a JOIN accepted m
  ON 10 * greatest(CAST(a.power AS DOUBLE), CAST(m.power AS DOUBLE))
       <= 11 * least(CAST(a.power AS DOUBLE), CAST(m.power AS DOUBLE))
 AND 10 * greatest(CAST(a.engine_displacement AS DOUBLE), CAST(m.engine_displacement AS DOUBLE))
       <= 11 * least(CAST(a.engine_displacement AS DOUBLE), CAST(m.engine_displacement AS DOUBLE))
GROUP BY a.power, a.engine_displacement
