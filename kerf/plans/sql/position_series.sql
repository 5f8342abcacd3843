SELECT site_id, machine, report_date,
       row_number() OVER (PARTITION BY site_id, machine, report_date ORDER BY ts, arrival) AS step_no,
       seq, ts, x, y
FROM ${kept_events}
