-- The log without repeated events.
SELECT * FROM ${event_log}
QUALIFY seq = min(seq) OVER (PARTITION BY site_id, ts, program, x, y, feed_override, user_name, machine)
