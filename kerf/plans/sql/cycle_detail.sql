SELECT site_id, machine, report_date, segment_id, cycle_id + 1 AS cycle_no,
       strftime(start_ts, '%H:%M') AS start_hm, strftime(end_ts, '%H:%M') AS end_hm,
       printf('%.2f', duration_min)::DOUBLE AS duration_min, state, user_name,
       replace(replace(replace(program, ' (ala 2.5)', ''), '.tap', ''), 'No File Loaded.', '-') AS label
FROM ${cycled_segments}
