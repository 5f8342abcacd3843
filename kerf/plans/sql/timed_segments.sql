-- Segments with their total, moving and stopped time in whole thousandths of a minute.
SELECT *, coalesce(round(duration_min * 1000), 0)::BIGINT AS total,
       if(state = 'MOVIMIENTO', total, 0) AS moving, if(state = 'DETENIDO', total, 0) AS standing
FROM ${cycled_segments}
