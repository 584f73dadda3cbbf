-- A WITH clause that parses dump_lines into lines, path_nodes, review_lines and records.
WITH stripped AS (
  SELECT file_name, line_no, batch_no, regexp_replace(line, '\r$', '') AS line,
         count(*) FILTER (starts_with(line, 'Id:   ')) OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no
  FROM dump_lines
), lines AS (
  SELECT *, ltrim(line, ' ') AS body, list_filter(string_split(line, ' '), lambda word: word <> '') AS words,
         regexp_extract(line, '^ *(ASIN|title|group|salesrank|similar|categories|reviews): ', 1) AS label,
         body[length(label) + 3:] AS value
  FROM stripped
), path_lines AS (
  SELECT file_name, record_no, string_split(body, '|')[2:] AS nodes,
         row_number() OVER (PARTITION BY file_name, record_no ORDER BY line_no) - 1 AS path_no
  FROM lines
  WHERE record_no >= 0 AND starts_with(body, '|')
), path_nodes AS (
  SELECT file_name, record_no, path_no, depth::INT AS depth,
         try_cast(regexp_extract(node, '\[(-?[0-9]+)\]$', 1) AS BIGINT) AS category_id,
         nullif(string_split(node, '[')[1], '') AS category_name
  FROM (SELECT *, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS depth FROM path_lines)
), review_lines AS (
  SELECT file_name, record_no,
         row_number() OVER (PARTITION BY file_name, record_no ORDER BY line_no) - 1 AS review_no,
         CASE WHEN day[1] BETWEEN 1 AND 9999 THEN
           try_cast(printf('%04d-%02d-%02d', day[1], day[2], day[3]) AS DATE) END AS review_date,
         words[3] AS customer_id, numbers[5] AS rating, numbers[7] AS votes, numbers[9] AS helpful
  FROM (SELECT *, list_transform(string_split(words[1], '-'), lambda part: try_cast(part AS INT)) AS day,
               list_transform(words, lambda word: try_cast(regexp_extract(word, '^-?[0-9]+$') AS INT)) AS numbers
        FROM lines
        WHERE record_no >= 0 AND regexp_full_match(words[1], '[0-9]+-[0-9]+-[0-9]+'))
), headers AS (
  SELECT file_name, record_no, arg_min(batch_no, line_no) AS batch_no,
         try_cast(regexp_extract(arg_min(line, line_no), '^Id:   (-?[0-9]+)$', 1) AS BIGINT) AS product_id,
         arg_min(value, line_no) FILTER (label = 'ASIN') AS asin,
         arg_min(value, line_no) FILTER (label = 'title') AS title,
         arg_min(value, line_no) FILTER (label = 'group') AS group_name,
         arg_min(value, line_no) FILTER (label = 'salesrank') AS rank_text,
         try_cast(regexp_extract(rank_text, '^-?[0-9]+$') AS INT) AS sales_rank,
         coalesce(arg_min(words[3:], line_no) FILTER (label = 'similar'), []) AS similar_asins,
         coalesce(arg_min(value, line_no) FILTER (label = 'categories'), '0') AS paths_text,
         arg_min(words, line_no) FILTER (label = 'reviews') AS review_words,
         try_cast(regexp_extract(review_words[3], '^-?[0-9]+$') AS INT) AS total,
         if(review_words IS NULL, '0', review_words[5]) AS downloaded_text
  FROM lines
  WHERE record_no >= 0
  GROUP BY file_name, record_no
), records AS (
  SELECT headers.*, coalesce(r.n, 0) AS review_count,
         row_number() OVER (ORDER BY batch_no, file_name, record_no) AS dump_order,
         list_filter([
           if(asin IS NULL, 'no_asin', NULL),
           if(product_id IS NULL OR (rank_text IS NOT NULL AND sales_rank IS NULL) OR p.bad_number OR r.bad_number,
              'bad_number', NULL),
           if(r.bad_date, 'bad_date', NULL),
           if(try_cast(regexp_extract(paths_text, '^-?[0-9]+$') AS BIGINT) = coalesce(p.n, 0), NULL, 'path_count'),
           if(try_cast(regexp_extract(downloaded_text, '^-?[0-9]+$') AS BIGINT) = coalesce(r.n, 0),
              NULL, 'review_count')
         ], lambda fault: fault IS NOT NULL) AS faults,
         coalesce(length(asin) > 10 OR length(title) > 500 OR length(group_name) > 50 OR p.too_long OR r.too_long
                  OR list_max(list_transform(similar_asins, lambda code: length(code))) > 10, false) AS too_long
  FROM headers
  LEFT JOIN (SELECT file_name, record_no, count(DISTINCT path_no) AS n, bool_or(category_id IS NULL) AS bad_number,
                    bool_or(length(category_name) > 100) AS too_long
             FROM path_nodes GROUP BY ALL) AS p USING (file_name, record_no)
  LEFT JOIN (SELECT file_name, record_no, count(*) AS n, bool_or(review_date IS NULL) AS bad_date,
                    bool_or(rating IS NULL OR votes IS NULL OR helpful IS NULL) AS bad_number,
                    bool_or(length(customer_id) > 14) AS too_long
             FROM review_lines GROUP BY ALL) AS r USING (file_name, record_no)
)
