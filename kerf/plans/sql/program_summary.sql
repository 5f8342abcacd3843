SELECT site_id, machine, report_date, program,
       replace(replace(replace(program, ' (ala 2.5)', ''), '.tap', ''),
               'No File Loaded.', 'Sin definir') AS label,
       count(*) AS cycles,
       printf('%.2f', sum(round(duration_min * 1000)) / 1000 / count(*))::DOUBLE AS avg_duration_min,
       printf('%.2f', sum(round(motion_min * 1000)) / 1000 / count(*))::DOUBLE AS avg_motion_min,
       printf('%.2f', sum(round(stopped_min * 1000)) / 1000 / count(*))::DOUBLE AS avg_stopped_min
FROM ${cycle_summary}
WHERE program IS NOT NULL
GROUP BY site_id, machine, report_date, program
