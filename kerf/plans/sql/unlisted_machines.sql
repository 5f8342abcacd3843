WITH roster AS ${machine_roster}
SELECT site_id, machine, count(*) AS row_count, count(DISTINCT ts::DATE) AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT arg_min(r.machine, position) FROM roster r
        WHERE r.site_id = l.site_id
          AND lower(trim(r.machine, ' ')) = lower(trim(l.machine, ' '))) AS likely_machine
FROM machine_log l ANTI JOIN roster USING (site_id, machine)
WHERE machine IS NOT NULL
GROUP BY site_id, machine
