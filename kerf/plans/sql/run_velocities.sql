SELECT site_id, machine, report_date, run_id, dt, dx, dy, x_vel, y_vel, vel, status,
       x_start, y_start, x_end, y_end, segment_id
FROM ${rated_runs}
