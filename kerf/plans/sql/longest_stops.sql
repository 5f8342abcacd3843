SELECT site_id, date_trunc('week', report_date)::DATE AS week_start,
       (row_number() OVER (PARTITION BY site_id, week_start
                           ORDER BY duration_min DESC, start_ts, machine, segment_id))::INTEGER AS stop_rank,
       machine, start_ts, end_ts, duration_min, program, user_name
FROM ${cycled_segments}
WHERE state = 'DETENIDO' AND end_ts IS NOT NULL
QUALIFY stop_rank <= 5
