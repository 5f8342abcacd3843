SELECT program, count(*) AS cycles, count(DISTINCT (site_id, machine)) AS machines,
       count(DISTINCT site_id) AS sites, quantile_cont(duration_min, 0.5) AS median_min,
       quantile_cont(duration_min, 0.9) AS p90_min, sum(motion) / 1000 AS motion_min,
       row_number() OVER ranking AS motion_rank,
       sum(sum(motion)) OVER ranking / sum(sum(motion)) OVER () AS cumulative_share
FROM ${production_cycles}
GROUP BY program
WINDOW ranking AS (ORDER BY sum(motion) DESC, program)
