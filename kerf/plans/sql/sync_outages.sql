WITH syncs AS (
    SELECT DISTINCT site_id, sync_date FROM ${dated_marks} WHERE sync_date IS NOT NULL
), gaps AS (
    SELECT site_id, sync_date + 1 AS first_missed,
           lead(sync_date) OVER (PARTITION BY site_id ORDER BY sync_date) AS resumed_on
    FROM syncs
)
SELECT *, (resumed_on - first_missed)::INTEGER AS missed_days,
       (SELECT count(*) FROM machine_log l
        WHERE l.site_id = g.site_id AND synced_on BETWEEN first_missed AND resumed_on) AS backlog_rows
FROM gaps g
WHERE resumed_on > first_missed
