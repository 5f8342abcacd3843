WITH entries AS ${reported_entries},
machine_rows AS (
    SELECT site_id, report_date, machine, 'programs' AS section FROM ${program_summary}
    UNION ALL SELECT site_id, report_date, machine, 'detail' FROM ${cycle_detail}
    UNION ALL SELECT site_id, report_date, machine, 'positions' FROM ${position_series}
    UNION ALL SELECT site_id, report_date, machine, 'turning_points' FROM ${turning_points}
    UNION ALL SELECT site_id, report_date, machine, 'velocity' FROM ${velocity_steps}
), stored AS (
    SELECT * FROM machine_rows SEMI JOIN entries USING (site_id, report_date, machine)
    UNION ALL SELECT site_id, report_date, machine, 'totals' FROM entries
), sections AS (
    SELECT site_id, report_date,
           unnest(['totals', 'programs', 'detail', 'positions', 'turning_points', 'velocity']) AS section
    FROM ${notification_outbox}
    WHERE has_report
)
SELECT site_id, report_date, section, count(machine) AS row_count, count(DISTINCT machine) AS machines
FROM sections LEFT JOIN stored USING (site_id, report_date, section)
GROUP BY ALL
