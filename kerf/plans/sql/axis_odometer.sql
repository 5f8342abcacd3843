WITH daily AS (
    SELECT site_id, machine, report_date,
           coalesce(sum(abs(dx)) FILTER (axis IS NULL AND s.dt <= 3), 0) AS x_mm,
           coalesce(sum(abs(dy)) FILTER (axis IS NULL AND s.dt <= 3), 0) AS y_mm,
           coalesce(sum(abs(dx)) FILTER (s.dt > 3), 0) AS x_unlogged_mm,
           coalesce(sum(abs(dy)) FILTER (s.dt > 3), 0) AS y_unlogged_mm
    FROM ${motion_steps} s
    LEFT JOIN ${coordinate_resets} r USING (site_id, machine, report_date, step_no)
    GROUP BY ALL
)
SELECT *, sum(x_mm) OVER so_far AS x_total_mm, sum(y_mm) OVER so_far AS y_total_mm
FROM daily
WINDOW so_far AS (PARTITION BY site_id, machine ORDER BY report_date)
