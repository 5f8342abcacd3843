SELECT site_id, machine, floor(x / 100)::INTEGER AS cell_x, floor(y / 100)::INTEGER AS cell_y,
       count(*) AS events, count(DISTINCT report_date) AS active_days,
       coalesce(sum(round(dt * 1e6)) FILTER (status = 'MOVIMIENTO'), 0) / 1e6 AS moving_s
FROM ${classified_steps}
WHERE x BETWEEN -4500 AND 4500 AND y BETWEEN -4500 AND 4500
GROUP BY ALL
