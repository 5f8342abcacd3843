SELECT site_id, machine, report_date, count(standard_min) AS production_cycles,
       sum(motion_min) / nullif(sum(duration_min), 0) AS availability,
       sum(standard_min) / sum(motion_min) FILTER (standard_min IS NOT NULL) AS performance,
       availability * performance AS effectiveness
FROM ${cycle_summary} c
LEFT JOIN ${standard_cycle_times} s ON s.program = c.program AND c.motion_min > 0
GROUP BY site_id, machine, report_date
