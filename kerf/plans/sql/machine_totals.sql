SELECT * EXCLUDE (segments),
       round_even(operation_min / 60 * 100, 0) / 100 AS operation_hr,
       round_even(motion_min / 60 * 100, 0) / 100 AS motion_hr,
       round_even(stopped_min / 60 * 100, 0) / 100 AS stopped_hr
FROM ${day_figures}
