-- Per dealer: rows, listings, vehicles, makes, mean price and days listed.
SELECT sp_id, min(sp_name) AS sp_name,
       count(*) AS rows,
       count(DISTINCT listing_id) AS listings,
       count(DISTINCT vin) AS vehicles,
       count(DISTINCT lower(regexp_replace(make_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'))) AS makes,
       avg(CASE WHEN coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(price AS DOUBLE) END) AS avg_price,
       avg(CASE WHEN regexp_full_match(daysonmarket, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(daysonmarket, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS INTEGER) END) AS avg_daysonmarket
FROM car_listings
WHERE sp_id IS NOT NULL
GROUP BY sp_id
