WITH neighbours AS (
    SELECT site_id, program AS from_program, lead(program) OVER day AS to_program,
           epoch_us(lead(start_ts) OVER day) - epoch_us(end_ts) AS micros
    FROM ${passes}
    WHERE program <> 'No File Loaded.'
    WINDOW day AS (PARTITION BY site_id, machine, report_date ORDER BY segment_id)
)
SELECT site_id, from_program, to_program, count(*) AS changeovers, sum(micros) / 1e6 AS total_s,
       min(micros) / 1e6 AS min_s, max(micros) / 1e6 AS max_s
FROM neighbours
WHERE from_program <> to_program
GROUP BY ALL
