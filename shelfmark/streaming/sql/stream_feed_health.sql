SELECT timezone('UTC', date_trunc('hour', utc)) AS window_start, count(*) AS row_count,
       count(*) - count(DISTINCT seq) AS copy_count,
       count(*) FILTER (asin IS NULL OR review_date IS NULL OR customer_id IS NULL OR review_no IS NULL
                        OR rating IS NULL OR votes IS NULL OR helpful IS NULL) AS null_count,
       count(*) FILTER (utc::DATE - review_date > 7) AS late_count,
       count(*) FILTER (review_date > utc::DATE) AS future_count
FROM (SELECT *, timezone('UTC', received_at) AS utc FROM staged_reviews)
GROUP BY ALL
