-- The log with the date on which each row's day closed, and whether the row came after it.
SELECT *, coalesce(synced_on > closed_on, false) AS late
FROM (SELECT *, (SELECT min(sync_date) FROM ${dated_marks} m
                 WHERE m.site_id = l.site_id AND sync_date > l.ts::DATE) AS closed_on
      FROM ${event_log} l)
