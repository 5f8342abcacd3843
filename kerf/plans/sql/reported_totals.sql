-- The totals that the daily run reports: listed machines, pending days, sites without a bad file.
SELECT t.*
FROM ${machine_totals: event_log=merged_log} t
SEMI JOIN ${machine_roster} r USING (site_id, machine)
SEMI JOIN ${pending_dates} p USING (site_id, report_date)
WHERE site_id NOT IN (SELECT site_id FROM ${validate_log_files} WHERE NOT accepted)
