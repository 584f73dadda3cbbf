SELECT label,
       row_number() OVER (
         PARTITION BY asin, label
         ORDER BY helpful DESC, direction * rating::BIGINT, review_no, review_date, customer_id) AS position,
       reviews.*
FROM (SELECT *, unnest(['MAIOR', 'MENOR']) AS label, unnest([-1, 1]) AS direction FROM products)
JOIN reviews USING (asin)
QUALIFY position <= 5
