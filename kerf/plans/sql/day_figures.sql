-- The minutes, cycles and number of segments of each machine-day.
SELECT site_id, machine, report_date,
       round_even(sum(total) / 1000 * 100, 0) / 100 AS operation_min,
       round_even(sum(moving) / 1000 * 100, 0) / 100 AS motion_min,
       round_even(sum(standing) / 1000 * 100, 0) / 100 AS stopped_min,
       count(DISTINCT cycle_id) AS cycles, count(*) AS segments
FROM ${timed_segments}
GROUP BY site_id, machine, report_date
