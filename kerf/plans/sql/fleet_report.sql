SELECT site_id, report_date, position, machine, cycles IS NOT NULL AS has_activity,
       operation_min, motion_min, stopped_min, cycles, operation_hr, motion_hr, stopped_hr
FROM ${reported_entries} e
LEFT JOIN ${machine_totals} t USING (site_id, machine, report_date)
