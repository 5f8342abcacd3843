SELECT CASE WHEN grouping(site_id) = 1 THEN 'fleet'
            WHEN grouping(machine) = 1 THEN 'site' ELSE 'machine' END AS level,
       week_start, site_id, machine, count(*) AS machine_days,
       sum(round(t.operation_min * 100)) / 100 AS operation_min,
       sum(round(t.motion_min * 100)) / 100 AS motion_min,
       sum(round(t.stopped_min * 100)) / 100 AS stopped_min, sum(cycles)::BIGINT AS cycles,
       sum(t.motion_min) / nullif(sum(t.operation_min), 0) AS utilization
FROM (SELECT *, date_trunc('week', report_date)::DATE AS week_start FROM ${machine_totals}) t
GROUP BY week_start, ROLLUP (site_id, machine)
