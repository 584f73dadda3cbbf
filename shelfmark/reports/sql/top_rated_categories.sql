SELECT category_name, sum(rating)::DOUBLE / count(*) AS avg_rating
FROM reviews JOIN category_path_nodes USING (asin) JOIN categories USING (category_id)
WHERE rating > 3 AND helpful > 0
GROUP BY ALL
ORDER BY avg_rating DESC, category_name NULLS LAST
LIMIT 5
