SELECT asin, min(asin) OVER same AS work_asin, count(*) OVER same AS edition_count, len(opinions) AS shared_reviews
FROM (SELECT asin, list_sort(list(DISTINCT struct_pack(review_date, customer_id, rating))) AS opinions
      FROM reviews GROUP BY asin)
WHERE len(opinions) >= 2
WINDOW same AS (PARTITION BY opinions)
QUALIFY edition_count > 1
