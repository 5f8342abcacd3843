-- The stored log with unusable numbers as nulls. `arrival` orders events with equal times.
SELECT seq, seq AS arrival, ts, program, user_name, machine, site_id, synced_on,
       CASE WHEN isfinite(x) THEN x END AS x,
       CASE WHEN isfinite(y) THEN y END AS y,
       CASE WHEN isfinite(feed_override) THEN feed_override END AS feed_override
FROM machine_log
