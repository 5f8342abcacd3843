-- Kept events with the number of their work session in the place of their day.
WITH flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER history + INTERVAL 7200 SECOND, true) AS starts
    FROM ${kept_events}
    WINDOW history AS (PARTITION BY site_id, machine ORDER BY ts, seq)
)
SELECT * REPLACE (
    count(*) FILTER (starts) OVER (PARTITION BY site_id, machine ORDER BY ts, seq) AS report_date)
FROM flagged
