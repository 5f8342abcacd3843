SELECT site_id, synced_on, count(*) FILTER (added IS NULL) AS stored_rows,
       count(*) FILTER (added) AS added_rows, count(*) FILTER (NOT added) AS skipped_rows,
       stored_rows + added_rows AS total_rows
FROM (SELECT site_id, synced_on, added FROM ${offered_events}
      UNION ALL SELECT site_id, synced_on, NULL FROM machine_log)
GROUP BY site_id, synced_on
