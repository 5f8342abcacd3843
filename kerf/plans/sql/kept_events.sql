-- Events with a time and a machine that do not come from a service account.
SELECT *, ts::DATE AS report_date
FROM ${event_log}
WHERE ts IS NOT NULL AND machine IS NOT NULL
  AND (user_name IS NULL OR user_name NOT IN ('ADMIN', 'Pc-Corte-1'))
