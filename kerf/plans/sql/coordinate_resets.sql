SELECT site_id, machine, report_date, step_no, start_ts, dt, program, user_name,
       x AS from_x, y AS from_y, next_x AS to_x, next_y AS to_y,
       CASE WHEN abs(x_vel) > 50 AND abs(y_vel) > 50 THEN 'both'
            WHEN abs(x_vel) > 50 THEN 'x' ELSE 'y' END AS axis,
       (next_x = 0 AND next_y = 0) IS TRUE AS to_origin
FROM ${classified_steps}
WHERE abs(x_vel) > 50 OR abs(y_vel) > 50
