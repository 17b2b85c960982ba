-- Name forms reached by two or more raw make spellings.
SELECT lower(regexp_replace(make_name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')) AS make_name,
       list_sort(list(DISTINCT make_name)) AS spellings,
       count(*) AS rows
FROM car_listings
WHERE make_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT make_name) >= 2
