-- The listed machines' events in the accepted files.
SELECT e.* REPLACE (if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y),
       [file_id, line_no] AS arrival
FROM ${read_event_log} e
SEMI JOIN ${machine_roster} r USING (site_id, machine)
WHERE file_id IN (SELECT file_id FROM ${validate_log_files} WHERE accepted)
