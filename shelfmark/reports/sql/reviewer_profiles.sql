WITH compared AS (
  SELECT *, rating - avg(rating) OVER (PARTITION BY asin ORDER BY customer_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS excess
  FROM reviews
), favourites AS (
  SELECT customer_id, group_name
  FROM reviews JOIN products USING (asin)
  WHERE group_name IS NOT NULL
  GROUP BY customer_id, group_name
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, group_name) = 1
)
SELECT customer_id, count(*) AS review_count, count(DISTINCT asin) AS product_count,
       min(review_date) AS first_date, max(review_date) AS last_date,
       sum(helpful) / nullif(sum(votes), 0) AS helpful_share,
       CASE WHEN abs(avg(excess)) < 1e-9 THEN 0 ELSE avg(excess) END AS rating_bias,
       min(group_name) AS top_group
FROM compared LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id
