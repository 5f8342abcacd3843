WITH voted AS (
    SELECT *, count(program) OVER (PARTITION BY site_id, machine, report_date, run_id, program) AS votes
    FROM ${motion_steps}
)
SELECT site_id, machine, report_date, run_id, count(*) AS steps, any_value(status) AS status,
       any_value(start_ts ORDER BY step_no) AS start_ts,
       any_value(end_ts ORDER BY step_no DESC) AS end_ts,
       any_value(x_start ORDER BY step_no) AS x_start,
       any_value(y_start ORDER BY step_no) AS y_start,
       any_value(x_end ORDER BY step_no DESC) AS x_end,
       any_value(y_end ORDER BY step_no DESC) AS y_end,
       CASE WHEN first(program ORDER BY step_no) = 'No File Loaded.'
            THEN first(program ORDER BY votes DESC, program)
            ELSE first(program ORDER BY step_no) END AS program,
       any_value(user_name ORDER BY step_no) AS user_name
FROM voted
GROUP BY site_id, machine, report_date, run_id
