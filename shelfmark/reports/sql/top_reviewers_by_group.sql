SELECT customer_id, group_name, count(*) AS review_count,
       row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, customer_id) AS group_rank
FROM reviews JOIN products USING (asin)
GROUP BY customer_id, group_name
QUALIFY group_rank <= 10
