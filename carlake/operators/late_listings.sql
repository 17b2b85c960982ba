-- Per landing month: rows, rows listed more than a year before landing, undated rows, late share.
WITH r AS (
  SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month,
         CAST(try_strptime(listed_date, '%Y-%m-%d') AS DATE) AS listed,
         CAST(ingested_at AS DATE) AS landed
  FROM car_listings
)
SELECT landing_month,
       count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', listed, landed) > 365) AS late_rows,
       count(*) FILTER (WHERE listed IS NULL) AS undated_rows,
       count(*) FILTER (WHERE date_diff('day', listed, landed) > 365) / count(*) AS late_share
FROM r
GROUP BY landing_month
