WITH days AS (
    SELECT *, site_id IN (SELECT site_id FROM ${machine_roster})
              AND EXISTS (SELECT 1 FROM ${event_log} l
                          WHERE l.site_id = p.site_id AND l.ts::DATE = p.report_date) AS has_report
    FROM ${pending_dates} p
)
SELECT site_id, report_date, has_report,
       'Reporte Pantógrafos (' || strftime(report_date, '%d-%m-%Y') || ')' AS subject,
       if(has_report, '', E'No se registraron movimientos en la fecha.\n')
           || '--- Email generado de forma automática ---' AS body,
       if(has_report, report_name, NULL) AS attachment, mail.sender AS sender,
       CASE WHEN mail.recipients IS NOT NULL
            THEN coalesce(list_aggregate(mail.recipients, 'string_agg', ', '), '') END AS recipients
FROM days JOIN site_settings USING (site_id)
