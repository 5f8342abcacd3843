-- Every line of every distinct file, with its own fields and those of the file's header.
WITH files AS (
    SELECT DISTINCT file_id, site_id, synced_on,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM log_files
), lines AS (
    SELECT file_id, site_id, synced_on, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
), fields AS (
    SELECT *,
           [CASE WHEN starts_with(field, '"')
                 THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                 ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM lines
)
SELECT l.*, h.fields AS header,
       [name FOR name IN ['DATE_TIME', 'G-CODE', 'X_POS', 'Y_POS', 'USER', 'MACHINE']
             IF NOT list_contains(h.fields, name)] AS missing
FROM fields l JOIN fields h ON h.file_id = l.file_id AND h.line_no = 1
