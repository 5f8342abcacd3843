WITH outcomes AS (
    SELECT site_id,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN list_contains(report_days, isodow(ts) - 1) IS NOT TRUE THEN 'skipped_weekday'
                WHEN machine IS NULL OR list_contains(machine_names, machine) IS NOT TRUE
                    THEN 'unlisted_machine'
                WHEN user_name IN ('ADMIN', 'Pc-Corte-1') THEN 'service_user'
                WHEN late THEN 'late' ELSE 'reportable' END AS outcome,
           count(*) AS row_count
    FROM ${closed_log} l LEFT JOIN site_settings USING (site_id)
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY site_id) AS share FROM outcomes
