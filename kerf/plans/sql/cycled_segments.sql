WITH directed AS (
    SELECT site_id, machine, report_date, segment_id, start_ts, end_ts, vel, program, user_name,
           round_even((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 / 60 * 1000, 0) / 1000 AS duration_min,
           if(vel = 0, 'DETENIDO', 'MOVIMIENTO') AS state,
           sign(vel)::INTEGER AS direction,
           coalesce(abs(sign(vel) - lag(sign(vel), 2) OVER day) = 2, false) AS dir_change
    FROM ${activity_segments}
    WINDOW day AS (PARTITION BY site_id, machine, report_date ORDER BY segment_id)
)
SELECT *, count(*) FILTER (dir_change)
              OVER (PARTITION BY site_id, machine, report_date ORDER BY segment_id) AS cycle_id
FROM directed
