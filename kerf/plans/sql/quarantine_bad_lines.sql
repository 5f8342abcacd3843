SELECT file_id, line_no, site_id, reason, line FROM ${csv_records} WHERE reason IS NOT NULL
