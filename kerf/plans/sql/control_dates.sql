WITH dates AS (
    SELECT site_id,
           CASE WHEN regexp_full_match(last_report_date, '\d{4}-\d{1,2}-\d{1,2}')
                 AND last_report_date NOT LIKE '0000%'
                THEN try_cast(last_report_date AS DATE) END AS last_report,
           (SELECT first(sync_date ORDER BY written_at DESC, mark_id DESC)
            FROM ${dated_marks} m WHERE m.site_id = s.site_id) AS last_sync
    FROM site_settings s
)
SELECT *, CASE WHEN last_report IS NULL THEN 'bad_report_date'
               WHEN last_sync IS NULL THEN 'bad_sync_date'
               WHEN last_report < last_sync - 1 THEN 'due'
               ELSE 'up_to_date' END AS status
FROM dates
