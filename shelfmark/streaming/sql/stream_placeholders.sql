SELECT asin, first_linked_at, listed_at,
       CASE WHEN listed_at IS NULL THEN 'open'
            WHEN listed_at > first_linked_at THEN 'filled'
            ELSE 'not_needed' END AS status
FROM (SELECT similar_asin AS asin, min(received_at) AS first_linked_at FROM staged_similar GROUP BY similar_asin)
LEFT JOIN (SELECT asin, min(received_at) AS listed_at FROM staged_products GROUP BY asin) USING (asin)
ANTI JOIN products USING (asin)
WHERE length(asin) <= 10
