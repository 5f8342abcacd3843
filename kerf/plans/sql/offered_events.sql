-- The events of the delivered files, and whether each is new to the log.
WITH delivered AS ${read_event_log},
identified AS (
    SELECT *, row(site_id, ts, program, if(isfinite(x), x, NULL), if(isfinite(y), y, NULL),
                  if(isfinite(feed_override), feed_override, NULL), user_name, machine) AS event
    FROM delivered
), stored AS (
    SELECT row(site_id, ts, program, x, y, feed_override, user_name, machine) AS event FROM ${event_log}
)
SELECT d.* EXCLUDE (event),
       NOT EXISTS (SELECT 1 FROM stored s WHERE s.event IS NOT DISTINCT FROM d.event)
       AND rank() OVER (PARTITION BY event ORDER BY synced_on, file_id) = 1 AS added
FROM identified d
