SELECT site_id, machine, report_date, cycle_id, count(*) AS steps, sum(length) AS path_mm,
       sum(round(dt * 1e6)) / 1e6 AS path_s, path_mm / nullif(path_s, 0) AS path_speed,
       greatest(max(x_start), max(x_end)) - least(min(x_start), min(x_end)) AS width_mm,
       greatest(max(y_start), max(y_end)) - least(min(y_start), min(y_end)) AS height_mm
FROM ${cutting_steps} s JOIN ${cycled_segments} c USING (site_id, machine, report_date, segment_id)
GROUP BY site_id, machine, report_date, cycle_id
