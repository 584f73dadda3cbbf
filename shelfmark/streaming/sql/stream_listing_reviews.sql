WITH listings AS (
  SELECT asin, min(received_at) AS listed_at
  FROM staged_products ANTI JOIN products USING (asin)
  WHERE asin IS NOT NULL
  GROUP BY asin
), matched AS (
  SELECT *, received_at >= listed_at AND received_at < listed_at + INTERVAL 24 HOURS AS on_first_day
  FROM listings LEFT JOIN (SELECT DISTINCT * FROM staged_reviews) USING (asin)
)
SELECT asin, listed_at, count(*) FILTER (received_at < listed_at) AS early_count,
       count(*) FILTER (on_first_day) AS first_day_count, avg(rating) FILTER (on_first_day) AS first_day_rating
FROM matched
GROUP BY ALL
