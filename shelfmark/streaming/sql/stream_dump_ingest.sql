-- include ingest/sql/parsed_dump.sql
, usable AS (
  SELECT * FROM records WHERE faults = [] AND NOT too_long
)
SELECT asin, product_id, title, sales_rank, group_name, count(*) OVER (PARTITION BY asin) AS record_count
FROM usable
QUALIFY dump_order = max(dump_order) OVER (PARTITION BY asin)
UNION
SELECT asin, NULL, NULL, NULL, NULL, 0
FROM (SELECT unnest(similar_asins) AS asin FROM usable) ANTI JOIN usable USING (asin)
