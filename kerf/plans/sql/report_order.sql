WITH entries AS ${reported_entries},
lines AS (
    SELECT *, 1 AS part, 'totals' AS section, NULL AS program, NULL AS segment_id FROM entries
    UNION ALL
    SELECT e.*, 2, 'programs', program, NULL
    FROM entries e JOIN ${program_summary} p USING (site_id, machine, report_date)
    UNION ALL
    SELECT e.*, 3, 'detail', NULL, segment_id
    FROM entries e JOIN ${cycle_detail} d USING (site_id, machine, report_date)
)
SELECT site_id,
       row_number() OVER (PARTITION BY site_id
                          ORDER BY report_date, position, part, program, segment_id) AS line_no,
       report_date, position, machine, section, program, segment_id
FROM lines
