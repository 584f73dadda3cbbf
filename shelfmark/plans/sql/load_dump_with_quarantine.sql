-- include ingest/sql/parsed_dump.sql
, screened AS (
  SELECT *, CASE WHEN faults <> [] THEN 'faulty'
                 WHEN too_long THEN 'too_long'
                 WHEN list_unique(similar_asins) < len(similar_asins) THEN 'repeated_key'
                 WHEN EXISTS (SELECT 1 FROM path_nodes WHERE file_name = r.file_name AND record_no = r.record_no
                              GROUP BY path_no, category_id HAVING count(*) > 1) THEN 'repeated_key' END AS flaw
  FROM records AS r
), thinned AS (
  SELECT *, coalesce(flaw, if(dump_order < max(dump_order) FILTER (flaw IS NULL) OVER (PARTITION BY asin),
                              'superseded', NULL)) AS loss
  FROM screened
)
SELECT file_name, record_no, asin, product_id,
       coalesce(loss, if(dump_order > min(dump_order) FILTER (loss IS NULL) OVER (PARTITION BY product_id),
                         'id_taken', 'loaded')) AS outcome,
       if(outcome = 'loaded', thinned.review_count, 0) AS review_count
FROM thinned
