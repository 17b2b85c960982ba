WITH listings AS (
  SELECT city, TRY_CAST(trim(year, E' \t\n\r\f\v') AS INT) AS year, description,
         CASE WHEN CAST(price AS DOUBLE) < 20000 THEN 'low' WHEN CAST(price AS DOUBLE) <= 50000 THEN 'medium'
              ELSE 'high' END AS price_band,
         CASE WHEN regexp_full_match(daysonmarket, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(daysonmarket, E' \t\n\r\f\v') AS INT) END AS days
  FROM (SELECT * FROM listing_store WHERE regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?'))
  WHERE city IS NOT NULL AND regexp_full_match(year, '\s*[+-]?[0-9]+\s*')
), words AS (
  SELECT city, year, price_band, lower(word) AS word, count(*) AS n
  FROM (SELECT *, unnest(regexp_extract_all(description, '[A-Za-z0-9_]+')) AS word FROM listings)
  WHERE length(word) >= 4 GROUP BY ALL
), top AS (
  SELECT city, year, price_band, (array_agg(word ORDER BY n DESC, word))[1:3] AS top_words FROM words GROUP BY ALL
)
SELECT city, year, price_band, count(*) AS listings, avg(days) AS avg_daysonmarket,
       coalesce(any_value(top_words), []) AS top_words
FROM listings LEFT JOIN top USING (city, year, price_band)
GROUP BY city, year, price_band
