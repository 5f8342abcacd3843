WITH speeds AS (
    SELECT program, feed_override, count(*) AS steps, sum(round(dt * 1e6)) / 1e6 AS seconds,
           sum(length) / seconds AS speed
    FROM ${cutting_steps}
    WHERE dt > 0 AND program <> 'No File Loaded.' AND feed_override IS NOT NULL
    GROUP BY program, feed_override
)
SELECT *, speed / nullif(max(speed) FILTER (feed_override = 100) OVER (PARTITION BY program), 0)
              AS relative_speed
FROM speeds
