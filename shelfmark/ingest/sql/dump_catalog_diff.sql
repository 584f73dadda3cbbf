-- include ingest/sql/parsed_dump.sql
SELECT crawled.asin,
       CASE WHEN held.asin IS NULL THEN 'new'
            WHEN held.product_id IS NULL THEN 'filled'
            WHEN (held.product_id, held.title, held.sales_rank, held.group_name) IS NOT DISTINCT FROM
                 (crawled.product_id, crawled.title, crawled.sales_rank, crawled.group_name) THEN 'same'
            WHEN coalesce(crawled.title, crawled.sales_rank::TEXT, crawled.group_name) IS NULL THEN 'discontinued'
            ELSE 'changed' END AS change,
       held.sales_rank AS old_rank, crawled.sales_rank AS new_rank,
       (SELECT count(*) FROM review_lines
        ANTI JOIN (FROM reviews WHERE asin = crawled.asin) USING (review_date, customer_id)
        WHERE file_name = crawled.file_name AND record_no = crawled.record_no) AS new_reviews
FROM (FROM records WHERE faults = [] QUALIFY dump_order = max(dump_order) OVER (PARTITION BY asin)) AS crawled
LEFT JOIN products AS held ON held.asin = crawled.asin
