WITH committed AS (
    SELECT site_id, count(*) AS days, max(report_date) AS newest FROM ${pending_dates} GROUP BY ALL
)
SELECT site_id, s.last_report_date AS previous_text, coalesce(days, 0) AS days_committed,
       coalesce(strftime(newest, '%Y-%m-%d'), s.last_report_date) AS last_report_date,
       CASE WHEN newest IS NULL THEN status
            WHEN newest < last_sync - 1 THEN 'due' ELSE 'up_to_date' END AS status_after
FROM site_settings s
JOIN ${control_dates} c USING (site_id)
LEFT JOIN committed USING (site_id)
