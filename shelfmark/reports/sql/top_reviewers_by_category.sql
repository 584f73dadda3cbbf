SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, customer_id) AS category_rank,
       customer_id, count(*) AS review_count, sum(helpful)::BIGINT AS helpful_sum
FROM (SELECT DISTINCT asin, category_id FROM category_path_nodes) JOIN reviews USING (asin)
GROUP BY category_id, customer_id
QUALIFY category_rank <= 10
