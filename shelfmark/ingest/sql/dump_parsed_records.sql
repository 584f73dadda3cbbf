-- include ingest/sql/parsed_dump.sql
SELECT file_name, record_no, batch_no, product_id, asin, title, group_name, sales_rank, similar_asins,
       coalesce(p.entries, []) AS paths, coalesce(r.entries, []) AS reviews
FROM records
LEFT JOIN (
  SELECT file_name, record_no, list(path ORDER BY path_no) AS entries
  FROM (SELECT file_name, record_no, path_no, list(struct_pack(category_id, category_name) ORDER BY depth) AS path
        FROM path_nodes GROUP BY ALL)
  GROUP BY ALL) AS p USING (file_name, record_no)
LEFT JOIN (
  SELECT file_name, record_no,
         list(struct_pack(review_date, customer_id, rating, votes, helpful) ORDER BY review_no) AS entries
  FROM review_lines
  GROUP BY ALL) AS r USING (file_name, record_no)
