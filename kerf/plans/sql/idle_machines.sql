SELECT site_id, machine, report_date, min(position) AS position,
       (SELECT count(*) FROM machine_log l
        WHERE l.site_id = e.site_id AND l.machine = e.machine AND l.ts::DATE = e.report_date) AS service_rows
FROM ${reported_entries} e
ANTI JOIN ${kept_events} k USING (site_id, machine, report_date)
GROUP BY site_id, machine, report_date
