-- The non-empty lines after the header, typed, with the reason if they are faulty.
WITH texts AS (
    SELECT *, [if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field)
               FOR field IN fields] AS texts,
           [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
               try_cast(text AS DOUBLE), NULL) FOR text IN texts] AS numbers
    FROM ${csv_lines}
    WHERE line_no > 1 AND line <> ''
), typed AS (
    SELECT *, texts[list_position(header, 'DATE_TIME')] AS time_text,
           CASE WHEN regexp_full_match(
                        time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND time_text NOT LIKE '0000%'
                THEN try_cast(time_text AS TIMESTAMP) END AS ts,
           texts[list_position(header, 'G-CODE')] AS program,
           numbers[list_position(header, 'X_POS')] AS x,
           numbers[list_position(header, 'Y_POS')] AS y,
           numbers[list_position(header, 'FRO')] AS feed_override,
           texts[list_position(header, 'USER')] AS user_name,
           texts[list_position(header, 'MACHINE')] AS machine
    FROM texts
)
SELECT *, CASE WHEN len(missing) > 0 THEN 'header'
               WHEN len(regexp_extract_all(line, '"')) & 1 = 1 OR len(fields) > len(header) THEN 'shape'
               WHEN time_text IS NOT NULL AND ts IS NULL THEN 'time'
               WHEN texts[list_position(header, 'X_POS')] IS NOT NULL AND x IS NULL
                 OR texts[list_position(header, 'Y_POS')] IS NOT NULL AND y IS NULL THEN 'position'
               END AS reason
FROM typed
