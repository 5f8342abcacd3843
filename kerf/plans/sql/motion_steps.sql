SELECT site_id, machine, report_date, step_no, start_ts, end_ts, program, user_name,
       dt, dx, dy, x_vel, y_vel, status, x_start, y_start, x_end, y_end, run_id
FROM ${classified_steps}
