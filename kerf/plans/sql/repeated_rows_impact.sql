SELECT site_id, machine, report_date, n.events - o.events AS repeats, t.segments, t.motion_min, t.cycles,
       c.segments AS clean_segments, c.motion_min AS clean_motion_min, c.cycles AS clean_cycles
FROM ${event_counts} n
JOIN ${event_counts: event_log=original_log} o USING (site_id, machine, report_date)
JOIN ${day_figures} t USING (site_id, machine, report_date)
JOIN ${day_figures: event_log=original_log} c USING (site_id, machine, report_date)
WHERE n.events > o.events
