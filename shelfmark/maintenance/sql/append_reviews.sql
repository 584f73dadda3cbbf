WITH screened AS (
  SELECT *,
         CASE WHEN asin IS NULL OR review_date IS NULL OR customer_id IS NULL OR review_no IS NULL
                   OR rating IS NULL OR votes IS NULL OR helpful IS NULL THEN 'null_value'
              WHEN length(asin) > 10 OR length(customer_id) > 14 THEN 'too_long'
              WHEN NOT EXISTS (FROM products WHERE asin = s.asin)
                   AND NOT EXISTS (FROM staged_products WHERE asin = s.asin) THEN 'unknown_product'
              WHEN EXISTS (FROM reviews WHERE asin = s.asin AND review_date = s.review_date
                                          AND customer_id = s.customer_id AND review_no = s.review_no)
                THEN 'already_stored' END AS flaw
  FROM (SELECT seq, asin, review_date, customer_id, review_no, rating, votes, helpful, count(*) AS copies
        FROM staged_reviews GROUP BY ALL) AS s
)
SELECT * EXCLUDE (flaw),
       coalesce(flaw, if(seq = min(seq) OVER (PARTITION BY flaw, asin, review_date, customer_id, review_no),
                         'appended', 'repeated')) AS outcome
FROM screened
