-- Runs with their net velocity, corrected status and segment.
WITH timed AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS dt, dt < ${min_run_s} AS short
    FROM ${status_runs}
), masked AS (
    SELECT * REPLACE (if(short, 0, x_start) AS x_start, if(short, 0, y_start) AS y_start,
                      if(short, 0, x_end) AS x_end, if(short, 0, y_end) AS y_end)
    FROM timed
), measured AS (
    SELECT *, round_even((x_end - x_start) * 1000, 0) / 1000 + 0 AS dx,
           round_even((y_end - y_start) * 1000, 0) / 1000 + 0 AS dy
    FROM masked
), unlimited AS (
    SELECT *, round_even(dx / nullif(dt, 0) * 1000, 0) / 1000 + 0 AS raw_x_vel,
           round_even(dy / nullif(dt, 0) * 1000, 0) / 1000 + 0 AS raw_y_vel
    FROM measured
), limited AS (
    SELECT *, if(abs(raw_x_vel) > ${max_axis_speed}, 0, raw_x_vel) AS x_vel,
           if(abs(raw_y_vel) > ${max_axis_speed}, 0, raw_y_vel) AS y_vel
    FROM unlimited
), signed AS (
    SELECT *, sign(if(x_vel = 0, y_vel, x_vel))
              * (round_even(sqrt(x_vel * x_vel + y_vel * y_vel) * 1000, 0) / 1000) + 0 AS vel
    FROM limited
), demoted AS (
    SELECT *, status = 'DETENIDO' OR coalesce(vel = 0, false) AS stopped FROM signed
), flagged AS (
    SELECT *, stopped IS DISTINCT FROM
              lag(stopped) OVER (PARTITION BY site_id, machine, report_date ORDER BY run_id) AS changed
    FROM demoted
)
SELECT * REPLACE (if(stopped, 'DETENIDO', 'MOVIMIENTO') AS status,
                  if(stopped, 0, x_start) AS x_start, if(stopped, 0, y_start) AS y_start,
                  if(stopped, 0, x_end) AS x_end, if(stopped, 0, y_end) AS y_end),
       count(*) FILTER (changed)
           OVER (PARTITION BY site_id, machine, report_date ORDER BY run_id) AS segment_id
FROM flagged
