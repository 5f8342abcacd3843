SELECT file_id, line_no, site_id, synced_on, ts, program, x, y, feed_override, user_name, machine
FROM ${csv_records}
WHERE reason IS NULL AND ts IS NOT NULL
