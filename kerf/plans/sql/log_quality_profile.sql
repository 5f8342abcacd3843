WITH flagged AS (
    SELECT *,
           row_number() OVER (PARTITION BY site_id, ts, program, x, y, feed_override, user_name, machine
                              ORDER BY seq) > 1 AS repeated,
           ts < max(ts) OVER (PARTITION BY site_id, synced_on, machine ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS behind
    FROM ${event_log}
)
SELECT site_id, synced_on, count(*) AS row_count,
       count(*) FILTER (ts IS NULL) AS no_time,
       count(*) FILTER (machine IS NULL) AS no_machine,
       count(*) FILTER (user_name IS NULL) AS no_user,
       count(*) FILTER (program IS NULL) AS no_program,
       count(*) FILTER (x IS NULL OR y IS NULL) AS no_position,
       count(*) FILTER (program = 'No File Loaded.') AS unloaded,
       count(*) FILTER (user_name IN ('ADMIN', 'Pc-Corte-1')) AS service_rows,
       count(*) FILTER (abs(x) > 4500 OR abs(y) > 4500) AS out_of_range,
       count(*) FILTER (repeated) AS repeats,
       count(*) FILTER (behind AND machine IS NOT NULL) AS out_of_order
FROM flagged
GROUP BY ALL
