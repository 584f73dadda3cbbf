-- include ingest/sql/parsed_dump.sql
SELECT file_name, count(*) FILTER (record_no >= 0) AS record_count,
       max(declared) FILTER (record_no < 0) AS declared_count, record_count = declared_count AS complete,
       coalesce(max(filled) FILTER (record_no >= 0), 0) AS longest_record
FROM (
  SELECT file_name, record_no, count(*) FILTER (line <> '') AS filled,
         arg_min(try_cast(regexp_extract(line, '^Total items: (-?[0-9]+)$', 1) AS BIGINT), line_no) AS declared
  FROM lines
  GROUP BY ALL)
GROUP BY file_name
