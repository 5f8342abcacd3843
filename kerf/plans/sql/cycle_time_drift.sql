WITH daily AS (
    SELECT site_id, machine, program, report_date, median(motion) / 1000 AS minutes,
           report_date - min(report_date) OVER (PARTITION BY site_id, machine, program) AS day_no
    FROM ${production_cycles}
    GROUP BY site_id, machine, program, report_date
)
SELECT site_id, machine, program, count(*) AS days, min(report_date) AS first_day,
       max(report_date) AS last_day, avg(minutes) AS mean_min,
       regr_intercept(minutes, day_no) AS fitted_first_min,
       regr_intercept(minutes, day_no) + regr_slope(minutes, day_no) * max(day_no) AS fitted_last_min
FROM daily
GROUP BY site_id, machine, program
HAVING count(*) >= 4
