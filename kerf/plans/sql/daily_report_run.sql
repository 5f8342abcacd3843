SELECT site_id, report_date, has_report, attachment, count(machine) AS active_machines,
       coalesce(sum(round(operation_min * 100)) / 100, 0) AS operation_min,
       coalesce(sum(round(motion_min * 100)) / 100, 0) AS motion_min,
       coalesce(sum(round(stopped_min * 100)) / 100, 0) AS stopped_min,
       coalesce(sum(cycles), 0)::BIGINT AS cycles,
       max(report_date) OVER (PARTITION BY site_id) AS last_report
FROM ${notification_outbox: event_log=merged_log} o
LEFT JOIN ${reported_totals} t USING (site_id, report_date)
WHERE site_id NOT IN (SELECT site_id FROM ${validate_log_files} WHERE NOT accepted)
GROUP BY site_id, report_date, has_report, attachment
