SELECT max_gap_s, max_axis_speed, min_run_s, site_id, sum(segments)::BIGINT AS segments,
       sum(round(motion_min * 100)) / 100 AS motion_min,
       sum(round(stopped_min * 100)) / 100 AS stopped_min, sum(cycles)::BIGINT AS cycles
FROM (SELECT 3 AS max_gap_s, 50 AS max_axis_speed, 10 AS min_run_s, * FROM ${day_figures}
      UNION ALL SELECT 2, 50, 10, * FROM ${day_figures: max_gap_s=2}
      UNION ALL SELECT 5, 50, 10, * FROM ${day_figures: max_gap_s=5}
      UNION ALL SELECT 3, 30, 10, * FROM ${day_figures: max_axis_speed=30}
      UNION ALL SELECT 3, 100, 10, * FROM ${day_figures: max_axis_speed=100}
      UNION ALL SELECT 3, 50, 5, * FROM ${day_figures: min_run_s=5}
      UNION ALL SELECT 3, 50, 20, * FROM ${day_figures: min_run_s=20})
GROUP BY ALL
