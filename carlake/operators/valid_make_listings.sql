-- Rows whose make is lower-case words joined by single blanks or hyphens.
SELECT *
FROM listing_store
WHERE regexp_full_match(make_name, '[a-z]+([ -][a-z]+)*')
