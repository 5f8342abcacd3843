-- Every roster entry on every pending day with any event.
SELECT site_id, report_date, position, machine
FROM ${pending_dates} p
ANTI JOIN ${idle_days} i USING (site_id, report_date)
JOIN ${machine_roster} r USING (site_id)
