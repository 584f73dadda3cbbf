WITH measured AS (
  SELECT group_name, asin, sales_rank, count(*) AS n, sum(rating)::DOUBLE / count(*) AS mean
  FROM products JOIN reviews USING (asin)
  WHERE sales_rank > 0
  GROUP BY ALL
), placed AS (
  -- The mean of a tie's first and last place.
  SELECT group_name,
         (rank() OVER by_sales + count(*) OVER by_sales) / 2 AS sales_place,
         (rank() OVER by_count + count(*) OVER by_count) / 2 AS count_place,
         (rank() OVER by_mean + count(*) OVER by_mean) / 2 AS mean_place
  FROM measured
  WINDOW by_sales AS (PARTITION BY group_name ORDER BY sales_rank),
         by_count AS (PARTITION BY group_name ORDER BY n),
         by_mean AS (PARTITION BY group_name ORDER BY mean)
), raw AS (
  SELECT group_name, count(*) AS product_count,
         corr(sales_place, count_place) AS by_count, corr(sales_place, mean_place) AS by_mean
  FROM placed
  GROUP BY ALL
)
SELECT group_name, product_count,
       CASE WHEN isnan(by_count) THEN NULL WHEN abs(by_count) < 1e-9 THEN 0 ELSE by_count END AS count_correlation,
       CASE WHEN isnan(by_mean) THEN NULL WHEN abs(by_mean) < 1e-9 THEN 0 ELSE by_mean END AS rating_correlation
FROM raw
