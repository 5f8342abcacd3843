SELECT e.seq, site_id, machine, report_date, e.ts, run_id, segment_id, cycle_id, s.state,
       c.program AS cycle_program
FROM ${classified_steps} e
JOIN ${run_velocities} r USING (site_id, machine, report_date, run_id)
JOIN ${cycled_segments} s USING (site_id, machine, report_date, segment_id)
JOIN ${cycle_summary} c USING (site_id, machine, report_date, cycle_id)
