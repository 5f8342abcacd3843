SELECT site_id, report_date, weekday
FROM ${pending_dates} p
WHERE NOT EXISTS (SELECT 1 FROM machine_log l WHERE l.site_id = p.site_id AND l.ts::DATE = p.report_date)
