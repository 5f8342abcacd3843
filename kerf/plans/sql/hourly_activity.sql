WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_ts
    FROM ${cycled_segments}
    WHERE end_ts > start_ts
), pieces AS (
    SELECT *, epoch_us(least(end_ts, hour_ts + INTERVAL 1 HOUR))
              - epoch_us(greatest(start_ts, hour_ts)) AS micros
    FROM hours
)
SELECT site_id, machine, hour_ts, sum(if(state = 'MOVIMIENTO', micros, 0)) / 1e6 AS motion_s,
       sum(if(state = 'DETENIDO', micros, 0)) / 1e6 AS stopped_s
FROM pieces
GROUP BY ALL
