SELECT site_id, machine, date_trunc('minute', ts) AS minute_ts, count(*) AS events,
       any_value(x ORDER BY ts, seq) AS x_first, any_value(x ORDER BY ts DESC, seq DESC) AS x_last,
       min(x) AS x_min, max(x) AS x_max,
       any_value(y ORDER BY ts, seq) AS y_first, any_value(y ORDER BY ts DESC, seq DESC) AS y_last,
       min(y) AS y_min, max(y) AS y_max
FROM ${kept_events}
GROUP BY ALL
