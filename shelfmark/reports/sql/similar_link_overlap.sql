SELECT asin, similar_asin,
       EXISTS (FROM similar_products WHERE asin = link.similar_asin AND similar_asin = link.asin) AS mutual,
       (SELECT group_name FROM products WHERE asin = link.asin)
         = (SELECT group_name FROM products WHERE asin = link.similar_asin) AS same_group,
       (SELECT count(*) FROM (
          SELECT category_id FROM category_path_nodes WHERE asin = link.asin
          INTERSECT
          SELECT category_id FROM category_path_nodes WHERE asin = link.similar_asin)) AS shared_categories,
       (SELECT count(*) FROM (
          SELECT customer_id FROM reviews WHERE asin = link.asin
          INTERSECT
          SELECT customer_id FROM reviews WHERE asin = link.similar_asin)) AS shared_reviewers
FROM (SELECT DISTINCT * FROM similar_products) AS link
