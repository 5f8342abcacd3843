WITH passes AS ${passes}
SELECT site_id, report_date, user_name, a.machine AS machine_a, b.machine AS machine_b,
       count(*) AS pass_pairs,
       sum(epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts))) / 1e6
           AS overlap_s,
       min(greatest(a.start_ts, b.start_ts)) AS first_ts
FROM passes a JOIN passes b USING (site_id, report_date, user_name)
WHERE a.machine < b.machine AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY ALL
