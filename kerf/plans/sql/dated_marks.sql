-- Sync marks with the date that they state, null if unreadable.
SELECT *, CASE WHEN regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') AND text NOT LIKE '0000%'
               THEN try_cast(text AS DATE) END AS sync_date
FROM (SELECT *, trim(mark_text, E' \t\r\n') AS text FROM sync_marks)
