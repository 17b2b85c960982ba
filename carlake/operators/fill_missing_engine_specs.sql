WITH known AS (
  SELECT make_name, model_name, engine_type, year,
         unnest(['engine_cylinders', 'engine_displacement', 'power', 'torque']) AS spec,
         unnest([CAST(engine_cylinders AS DOUBLE), engine_displacement, power, torque]) AS figure
  FROM listing_store
), valid AS (
  SELECT * FROM known WHERE figure > 0 AND NOT isnan(figure)
), of_year AS (
  SELECT make_name, model_name, engine_type, year, spec, quantile_disc(figure, 0.5) AS median FROM valid GROUP BY ALL
), of_all AS (
  SELECT make_name, model_name, engine_type, spec, quantile_disc(figure, 0.5) AS median FROM valid GROUP BY ALL
), numbered AS (
  SELECT row_number() OVER () AS row_no, * FROM listing_store
), wanted AS (
  SELECT row_no, make_name, model_name, engine_type, year,
         unnest(['engine_cylinders', 'engine_displacement', 'power', 'torque']) AS spec,
         unnest([CAST(engine_cylinders AS DOUBLE), engine_displacement, power, torque]) AS figure
  FROM numbered
), found AS (
  SELECT row_no, map_from_entries(list((spec, coalesce(y.median, a.median)))) AS medians
  FROM wanted LEFT JOIN of_year y USING (make_name, model_name, engine_type, year, spec)
  LEFT JOIN of_all a USING (make_name, model_name, engine_type, spec)
  WHERE (figure IS NULL OR isnan(figure) OR figure <= 0) AND coalesce(y.median, a.median) IS NOT NULL
  GROUP BY row_no
)
SELECT vin, daysonmarket, price, year, engine_type, city, make_name, model_name,
       CAST(coalesce(medians['engine_cylinders'], engine_cylinders) AS INT) AS engine_cylinders,
       CAST(coalesce(medians['engine_displacement'], engine_displacement) AS FLOAT) AS engine_displacement,
       CAST(coalesce(medians['power'], power) AS FLOAT) AS power, CAST(coalesce(medians['torque'], torque) AS FLOAT) AS torque,
       description,
       list_filter(['engine_cylinders', 'engine_displacement', 'power', 'torque'], lambda s: medians[s] IS NOT NULL) AS filled
FROM numbered LEFT JOIN found USING (row_no)
