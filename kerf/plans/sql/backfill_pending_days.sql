SELECT site_id, machine, report_date, segment_id, start_ts, end_ts, vel, program, user_name,
       duration_min, cycle_id
FROM ${cycled_segments} s
SEMI JOIN ${pending_dates} p USING (site_id, report_date)
SEMI JOIN ${machine_roster} r USING (site_id, machine)
