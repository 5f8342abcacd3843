WITH days AS (
    SELECT site_id, last_report + unnest(range(1, last_sync - last_report))::INTEGER AS report_date
    FROM ${control_dates}
    WHERE status = 'due'
)
SELECT site_id, report_date, (isodow(report_date) - 1)::INTEGER AS weekday,
       replace(report_file_base_name, 'date', strftime(report_date, '%d-%m-%Y')) AS report_name
FROM days JOIN site_settings USING (site_id)
WHERE list_contains(report_days, isodow(report_date) - 1)
