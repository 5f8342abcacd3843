-- The number and the extent of each machine-day's kept events.
SELECT site_id, machine, report_date, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM ${kept_events}
GROUP BY ALL
