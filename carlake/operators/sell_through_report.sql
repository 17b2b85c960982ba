WITH vehicles AS (
  SELECT make_name, model_name, vin,
         max(CASE WHEN regexp_full_match(daysonmarket, '\s*[+-]?[0-9]+\s*')
                   AND TRY_CAST(trim(daysonmarket, E' \t\n\r\f\v') AS INT) >= 0
                  THEN TRY_CAST(trim(daysonmarket, E' \t\n\r\f\v') AS INT) END) AS days,
         vin NOT IN (SELECT vin FROM car_listings WHERE vin IS NOT NULL) AS gone
  FROM listing_store WHERE vin IS NOT NULL AND make_name IS NOT NULL AND model_name IS NOT NULL
  GROUP BY ALL
)
SELECT make_name, model_name, count(*) AS vehicles, count(*) FILTER (gone) AS gone,
       count(*) FILTER (gone) / count(*) AS gone_share, avg(days) FILTER (gone) AS avg_days_listed
FROM vehicles GROUP BY make_name, model_name
