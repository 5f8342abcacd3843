WITH RECURSIVE cycles AS ${production_cycles},
remaining AS (
    SELECT program, motion_min, 0 AS rounds FROM cycles
    UNION ALL
    SELECT program, motion_min, rounds + 1
    FROM (SELECT *, abs(motion_min - avg(motion_min) OVER alike)
                    <= 3 * stddev_pop(motion_min) OVER alike + 0.000001 AS near
          FROM remaining
          WINDOW alike AS (PARTITION BY program))
    QUALIFY near AND NOT bool_and(near) OVER (PARTITION BY program)
), final AS (
    SELECT * FROM remaining QUALIFY rounds = max(rounds) OVER (PARTITION BY program)
)
SELECT program, (SELECT count(*) FROM cycles c WHERE c.program = f.program) AS cycles,
       count(*) AS kept, rounds, avg(motion_min) AS standard_min,
       min(motion_min) AS low_min, max(motion_min) AS high_min
FROM final f
GROUP BY program, rounds
