SELECT site_id, machine, date_trunc('week', report_date)::DATE AS week_start,
       count(*) FILTER (standing >= 5000) AS interruptions,
       sum(if(standing >= 5000, 0, total)) / 1000 AS running_min,
       sum(if(standing >= 5000, total, 0)) / 1000 AS down_min,
       running_min / nullif(interruptions, 0) AS mean_between_min,
       down_min / nullif(interruptions, 0) AS mean_resume_min
FROM ${timed_segments}
GROUP BY site_id, machine, week_start
