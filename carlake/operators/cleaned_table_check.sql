-- One-row validation of a stored cleaned table.
WITH keys AS (SELECT year, vin, count(*) AS n FROM listing_store GROUP BY year, vin)
SELECT (SELECT count(*) FROM listing_store) AS rows,
       (SELECT count(*) FROM keys WHERE n > 1) AS duplicate_keys,
       (SELECT count(*) FROM listing_store)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_store)) AS exact_repeats,
       (SELECT count(*) FROM listing_store WHERE NOT coalesce(regexp_full_match(year, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*'), false)) AS bad_years,
       (SELECT count(*) FROM listing_store WHERE NOT coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false)) AS bad_prices,
       (SELECT count(*) FROM listing_store WHERE model_name IN ('true', 'false')) AS junk_models
