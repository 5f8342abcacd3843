WITH files AS (
    SELECT file_id, site_id, file_name, count(*) AS deliveries FROM log_files GROUP BY ALL
), headers AS (
    SELECT file_id, coalesce(list_aggregate(missing, 'string_agg', ','), '') AS missing_columns
    FROM ${csv_lines}
    WHERE line_no = 1
)
SELECT file_id, f.site_id, file_name, deliveries, missing_columns, count(line_no) AS data_lines,
       count(ts) FILTER (reason IS NULL) AS events, count(reason) AS bad_lines,
       data_lines - events - bad_lines AS undated_lines,
       missing_columns = '' AND bad_lines = 0 AS accepted
FROM files f JOIN headers USING (file_id) LEFT JOIN ${csv_records} r USING (file_id)
GROUP BY file_id, f.site_id, file_name, deliveries, missing_columns
