WITH voted AS (
    SELECT *,
           count(program) OVER (PARTITION BY site_id, machine, report_date, segment_id, program) AS votes
    FROM ${rated_runs}
)
SELECT site_id, machine, report_date, segment_id,
       any_value(start_ts ORDER BY run_id) AS start_ts,
       any_value(end_ts ORDER BY run_id DESC) AS end_ts,
       any_value(x_start ORDER BY run_id) AS x_start,
       any_value(y_start ORDER BY run_id) AS y_start,
       any_value(x_end ORDER BY run_id DESC) AS x_end,
       any_value(y_end ORDER BY run_id DESC) AS y_end,
       avg(vel) AS vel,
       CASE WHEN first(program ORDER BY run_id) = 'No File Loaded.'
            THEN first(program ORDER BY votes DESC, program)
            ELSE first(program ORDER BY run_id) END AS program,
       any_value(user_name ORDER BY run_id) AS user_name
FROM voted
GROUP BY site_id, machine, report_date, segment_id
