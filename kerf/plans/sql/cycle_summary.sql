SELECT site_id, machine, report_date, cycle_id, count(*) AS segments,
       min(start_ts) AS start_ts, max(end_ts) AS end_ts, sum(total) / 1000 AS duration_min,
       sum(moving) / 1000 AS motion_min, sum(standing) / 1000 AS stopped_min,
       any_value(program ORDER BY segment_id) AS program
FROM ${timed_segments}
GROUP BY site_id, machine, report_date, cycle_id
