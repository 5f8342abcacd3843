SELECT site_id, report_date, position, machine,
       CASE WHEN has_activity THEN
                'Tiempo de operación: ' || operation_min || ' min. (' || operation_hr || E' hs.)\n' ||
                'Tiempo en movimiento: ' || motion_min || ' min. (' || motion_hr || E' hs.)\n' ||
                'Tiempo en detención: ' || stopped_min || ' min. (' || stopped_hr || E' hs.)\n' ||
                'N° de ciclos: ' || cycles
            ELSE 'No se registraron movimientos en la fecha de reporte.' END AS summary,
       CASE WHEN has_activity THEN
                'grafico_' || replace(machine, ' ', '_') || strftime(report_date, '_%d-%m-%Y.png')
            END AS chart_name,
       strftime(report_date, '%d/%m/%Y') AS date_label,
       strftime(last_sync, '%d/%m/%Y') AS generated_label
FROM ${fleet_report} f JOIN ${control_dates} c USING (site_id)
