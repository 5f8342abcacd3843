SELECT site_id, machine, report_date, segment_id, start_ts, cycle_id, direction
FROM ${cycled_segments}
WHERE dir_change
