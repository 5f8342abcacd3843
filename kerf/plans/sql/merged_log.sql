-- The stored log followed by the events that the files add.
SELECT * EXCLUDE (seq) REPLACE ([0, seq] AS arrival) FROM ${event_log}
UNION ALL BY NAME
SELECT site_id, synced_on, ts, program, user_name, machine, feed_override,
       if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y, [1, file_id, line_no] AS arrival
FROM ${offered_events}
WHERE added
