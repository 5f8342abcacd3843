SELECT site_id, date_trunc('week', report_date)::DATE AS week_start, user_name,
       count(DISTINCT report_date) AS active_days, count(DISTINCT machine) AS machines,
       count(*) FILTER (vel <> 0) AS passes, sum(moving) / 1000 AS motion_min,
       sum(standing) / 1000 AS stopped_min, sum(moving) / nullif(sum(total), 0) AS utilization
FROM ${timed_segments}
GROUP BY ALL
