WITH passes AS ${passes},
moments AS (
    SELECT DISTINCT site_id, report_date, unnest([start_ts, end_ts]) AS ts FROM passes
), periods AS (
    SELECT *, lead(ts) OVER (PARTITION BY site_id, report_date ORDER BY ts) AS next_ts,
           (SELECT count(*) FROM passes p
            WHERE p.site_id = m.site_id AND p.report_date = m.report_date
              AND p.start_ts <= m.ts AND m.ts < p.end_ts)::INTEGER AS machines_moving
    FROM moments m
)
SELECT site_id, report_date, machines_moving,
       sum(epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS seconds, min(ts) AS first_ts
FROM periods
WHERE next_ts IS NOT NULL
GROUP BY ALL
