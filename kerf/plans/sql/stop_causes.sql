WITH causes AS (
    SELECT site_id, machine,
           CASE WHEN s.dt > 3 THEN 'gap' WHEN s.status = 'DETENIDO' THEN 'jump'
                WHEN r.dt < 10 THEN 'short_move' ELSE 'no_net_motion' END AS cause,
           count(*) AS steps, sum(round(s.dt * 1e6)) / 1e6 AS seconds
    FROM ${motion_steps} s JOIN ${run_velocities} r USING (site_id, machine, report_date, run_id)
    WHERE s.dt IS NOT NULL AND r.status = 'DETENIDO'
    GROUP BY ALL
)
SELECT *, seconds / nullif(sum(seconds) OVER (PARTITION BY site_id, machine), 0) AS share FROM causes
