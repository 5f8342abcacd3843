WITH totals AS ${machine_totals},
compared AS (
    SELECT t.site_id, t.machine, t.report_date,
           t.motion_min / nullif(t.operation_min, 0) AS utilization,
           count(b.report_date) AS baseline_days,
           sum(b.motion_min) / nullif(sum(b.operation_min), 0) AS baseline_utilization
    FROM totals t
    LEFT JOIN totals b ON b.site_id = t.site_id AND b.machine = t.machine
                      AND b.report_date BETWEEN t.report_date - 7 AND t.report_date - 1
    GROUP BY ALL
)
SELECT *, utilization / nullif(baseline_utilization, 0) AS ratio FROM compared
