-- Cycles that moved under a named program; `motion` is in whole thousandths of a minute.
SELECT *, round(motion_min * 1000)::BIGINT AS motion
FROM ${cycle_summary}
WHERE program <> 'No File Loaded.' AND motion_min > 0
