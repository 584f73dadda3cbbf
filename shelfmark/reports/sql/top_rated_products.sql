SELECT asin, title, group_name, sum(rating)::DOUBLE / count(*) AS avg_rating
FROM reviews JOIN products USING (asin)
WHERE rating > 3 AND helpful > 0
GROUP BY ALL
ORDER BY avg_rating DESC, asin
LIMIT 10
