WITH working_days AS (
    SELECT *, report_date = max(report_date) OVER (PARTITION BY site_id) AS latest
    FROM (SELECT DISTINCT site_id, ts::DATE AS report_date FROM machine_log WHERE ts IS NOT NULL)
), days AS (
    SELECT *, count(events) OVER (PARTITION BY site_id, machine ORDER BY report_date) AS streak
    FROM (SELECT DISTINCT site_id, machine FROM ${machine_roster})
    JOIN working_days USING (site_id)
    LEFT JOIN ${event_counts} e USING (site_id, machine, report_date)
)
SELECT site_id, machine, min(report_date) AS first_day, max(report_date) AS last_day,
       count(*) AS idle_days, bool_or(latest) AS ongoing
FROM days
WHERE events IS NULL
GROUP BY site_id, machine, streak
