SELECT site_id, machine, report_date AS session_no, first_ts AS start_ts, last_ts AS end_ts, events,
       operation_min, motion_min, stopped_min, cycles
FROM ${event_counts: kept_events=session_events} e
JOIN ${day_figures: kept_events=session_events} t USING (site_id, machine, report_date)
