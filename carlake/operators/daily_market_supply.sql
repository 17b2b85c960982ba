WITH listings AS (
  SELECT listing_id, arg_max(vin, ingested_at) FILTER (ingested_at = last_seen) AS vin,
         arg_max(make_name, ingested_at) FILTER (ingested_at = last_seen) AS make_name,
         least(min(CAST(ingested_at AS DATE)),
               min(CASE WHEN regexp_full_match(listed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(listed_date AS DATE) END)) AS first,
         max(CAST(ingested_at AS DATE)) AS last
  FROM (SELECT *, max(ingested_at) OVER (PARTITION BY listing_id) AS last_seen FROM car_listings)
  GROUP BY listing_id
), offers AS (
  SELECT DISTINCT lower(regexp_replace(make_name, '[^a-zA-Z0-9\s]', '', 'g')) AS make_name,
         coalesce('vin ' || vin, 'listing ' || listing_id) AS car,
         CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM listings WHERE make_name IS NOT NULL
), neighbours AS (
  SELECT *, lag(day) OVER w AS before, lead(day) OVER w AS after
  FROM offers WINDOW w AS (PARTITION BY make_name, car ORDER BY day)
)
SELECT day, make_name, count(*) AS cars,
       count(*) FILTER (before IS NULL OR before < day - 1) AS arrived,
       count(*) FILTER (after IS NULL OR after > day + 1) AS departing
FROM neighbours GROUP BY day, make_name
