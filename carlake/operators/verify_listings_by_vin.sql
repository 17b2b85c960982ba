WITH cars AS (
  SELECT DISTINCT ON (listing_id, ingested_at) listing_id, ingested_at, vin,
         trim(lower(regexp_replace(make_name, '[^a-zA-Z0-9\s]', '', 'g')), E' \t\n\r\f' || chr(11)) AS make_name,
         CASE WHEN regexp_full_match(year, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(year, E' \t\n\r\f\v') AS INT) END AS year
  FROM car_listings WHERE length(vin) = 17
), makes AS (
  SELECT DISTINCT ON (code) code, make_name AS vin_make
  FROM (SELECT substr(vin, 1, 3) AS code, make_name, count(*) AS n FROM cars WHERE make_name IS NOT NULL GROUP BY ALL)
  ORDER BY code, n DESC, make_name
), years AS (
  SELECT DISTINCT ON (code) code, year AS vin_year
  FROM (SELECT substr(vin, 10, 1) AS code, year, count(*) AS n FROM cars WHERE year IS NOT NULL GROUP BY ALL)
  ORDER BY code, n DESC, year
), findings AS (
  SELECT *, CASE WHEN make_name IS NULL THEN 'missing' WHEN make_name <> vin_make THEN 'wrong' ELSE 'right' END AS make_finding,
         CASE WHEN year IS NULL THEN 'missing' WHEN (year - vin_year) % 30 <> 0 THEN 'wrong' ELSE 'right' END AS year_finding
  FROM cars LEFT JOIN makes ON makes.code = substr(vin, 1, 3) LEFT JOIN years ON years.code = substr(vin, 10, 1)
)
SELECT listing_id, ingested_at, vin, make_name, vin_make, make_finding, year, vin_year, year_finding
FROM findings WHERE make_finding <> 'right' OR year_finding <> 'right'
