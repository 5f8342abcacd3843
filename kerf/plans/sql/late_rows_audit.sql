SELECT site_id, machine, report_date, closed_on, count(*) AS events,
       count(*) FILTER (late) AS late_events,
       (max(synced_on - closed_on) FILTER (late))::INTEGER AS max_days_late
FROM ${kept_events: event_log=closed_log}
GROUP BY ALL
HAVING bool_or(late)
