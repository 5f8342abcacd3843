WITH rejected AS (
    SELECT site_id, count(*) AS rejected_files, sum(bad_lines) AS bad_lines,
           first({'id': file_id, 'name': file_name, 'missing': missing_columns}
                 ORDER BY synced_on, file_id) AS earliest
    FROM ${validate_log_files} v JOIN (SELECT DISTINCT file_id, synced_on FROM log_files) f USING (file_id)
    WHERE NOT accepted
    GROUP BY site_id
), withheld AS (
    SELECT site_id, count(*) AS days FROM ${pending_dates} GROUP BY site_id
)
SELECT site_id, if(starts_with(status, 'bad'), status, 'rejected_file') AS reason,
       coalesce(rejected_files, 0) AS rejected_files, coalesce(bad_lines, 0)::BIGINT AS bad_lines,
       earliest.id AS file_id, earliest.name AS file_name, earliest.missing AS missing_columns,
       coalesce(days, 0) AS withheld_days
FROM ${control_dates} c FULL JOIN rejected USING (site_id) LEFT JOIN withheld USING (site_id)
WHERE starts_with(status, 'bad') OR rejected.rejected_files > 0
