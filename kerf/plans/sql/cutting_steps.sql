-- The fully positioned steps of passes, with their length.
SELECT s.*, r.segment_id, sqrt(s.dx * s.dx + s.dy * s.dy) AS length
FROM ${classified_steps} s JOIN ${run_velocities} r USING (site_id, machine, report_date, run_id)
WHERE r.vel <> 0 AND s.dx IS NOT NULL AND s.dy IS NOT NULL
