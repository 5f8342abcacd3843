SELECT site_id, machine, report_date, cycle_id, program, motion_min, count(*) OVER alike AS peers,
       median(motion) OVER alike / 1000 AS median_min, motion / median(motion) OVER alike AS ratio
FROM ${production_cycles}
WINDOW alike AS (PARTITION BY site_id, machine, program)
QUALIFY peers >= 5 AND motion > 2 * median(motion) OVER alike
