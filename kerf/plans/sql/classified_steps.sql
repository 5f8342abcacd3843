-- Every kept event with the step that it starts, raw positions included.
WITH paired AS (
    SELECT *, row_number() OVER day AS step_no, ts AS start_ts, lead(ts) OVER day AS end_ts,
           lead(x) OVER day AS next_x, lead(y) OVER day AS next_y
    FROM ${kept_events}
    WINDOW day AS (PARTITION BY site_id, machine, report_date ORDER BY ts, arrival)
), measured AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS dt,
           round_even((next_x - x) * 1000, 0) / 1000 + 0 AS dx,
           round_even((next_y - y) * 1000, 0) / 1000 + 0 AS dy
    FROM paired
), timed AS (
    SELECT *,
           CASE WHEN dt <> 0 THEN round_even(dx / dt * 1000, 0) / 1000 + 0
                WHEN dx <> 0 THEN sign(dx) * 'inf'::DOUBLE END AS x_vel,
           CASE WHEN dt <> 0 THEN round_even(dy / dt * 1000, 0) / 1000 + 0
                WHEN dy <> 0 THEN sign(dy) * 'inf'::DOUBLE END AS y_vel
    FROM measured
), classified AS (
    SELECT *,
           CASE WHEN dt > ${max_gap_s}
                  OR abs(x_vel) > ${max_axis_speed} OR abs(y_vel) > ${max_axis_speed}
                THEN 'DETENIDO' ELSE 'MOVIMIENTO' END AS status
    FROM timed
), flagged AS (
    SELECT *, status IS DISTINCT FROM
              lag(status) OVER (PARTITION BY site_id, machine, report_date ORDER BY step_no) AS changed
    FROM classified
)
SELECT *,
       if(status = 'DETENIDO', 0, x) AS x_start, if(status = 'DETENIDO', 0, y) AS y_start,
       if(status = 'DETENIDO', 0, next_x) AS x_end, if(status = 'DETENIDO', 0, next_y) AS y_end,
       count(*) FILTER (changed)
           OVER (PARTITION BY site_id, machine, report_date ORDER BY step_no) AS run_id
FROM flagged
