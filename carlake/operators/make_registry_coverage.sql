-- Listed makes against registered makes, matched by name form.
WITH listed AS (
  SELECT lower(regexp_replace(make_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS make_name, count(*) AS listings
  FROM car_listings WHERE make_name IS NOT NULL GROUP BY 1
),
registered AS (
  SELECT lower(regexp_replace(make_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS make_name, count(*) AS registry_entries
  FROM car_makes GROUP BY 1
)
SELECT coalesce(l.make_name, r.make_name) AS make_name,
       coalesce(l.listings, 0) AS listings,
       coalesce(r.registry_entries, 0) AS registry_entries,
       CASE WHEN l.listings IS NULL THEN 'registered_only'
            WHEN r.registry_entries IS NULL THEN 'listed_only'
            ELSE 'both' END AS status
FROM listed l FULL OUTER JOIN registered r ON l.make_name = r.make_name
