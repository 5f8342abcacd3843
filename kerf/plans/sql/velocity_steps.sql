SELECT site_id, machine, report_date, segment_id, start_ts,
       lead(start_ts) OVER (PARTITION BY site_id, machine, report_date ORDER BY segment_id) AS valid_to,
       vel
FROM ${activity_segments}
