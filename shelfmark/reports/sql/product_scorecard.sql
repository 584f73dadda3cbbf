SELECT asin,
       CASE WHEN coalesce(title, sales_rank::TEXT, group_name) IS NOT NULL THEN 'active'
            WHEN product_id IS NOT NULL THEN 'discontinued'
            ELSE 'placeholder' END AS status,
       CASE WHEN sales_rank IS NOT NULL THEN
         row_number() OVER (PARTITION BY group_name ORDER BY sales_rank <= 0 NULLS LAST, sales_rank, asin)
       END AS group_rank,
       (SELECT count(*) FROM reviews WHERE asin = p.asin) AS review_count,
       (SELECT count(DISTINCT customer_id) FROM reviews WHERE asin = p.asin) AS reviewer_count,
       (SELECT avg(rating) FROM reviews WHERE asin = p.asin) AS avg_rating,
       (SELECT avg(rating) FROM reviews WHERE asin = p.asin AND rating > 3 AND helpful > 0) AS helpful_positive_avg,
       (SELECT max(review_date) FROM reviews WHERE asin = p.asin) AS last_review_date,
       (SELECT count(*) FROM similar_products WHERE asin = p.asin) AS out_links,
       (SELECT count(*) FROM similar_products WHERE similar_asin = p.asin) AS in_links,
       (SELECT count(DISTINCT category_id) FROM category_path_nodes WHERE asin = p.asin) AS category_count
FROM products AS p
