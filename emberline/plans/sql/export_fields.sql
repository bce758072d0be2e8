-- Every line with its unquoted fields, its file's column names and what kind of line it is.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM export_lines
), headers AS (
    SELECT file_id, line_no AS header_no, line_text AS header_text, coalesce(fields, []) AS names
    FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
)
SELECT *,
       CASE WHEN line_no = header_no THEN 'header' WHEN line_text IN ('', header_text) THEN 'skipped'
            WHEN fields IS NULL THEN 'bad_quoting' WHEN len(fields) > len(names) THEN 'too_many_fields'
            ELSE 'record' END AS status,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN field END
        FOR field IN fields] AS texts,
       [CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(trim(field) AS DOUBLE)) THEN try_cast(trim(field) AS DOUBLE) END
        FOR field IN fields] AS numbers,
       [name FOR name IN ['acq_date', 'date', 'datetime'] IF list_contains(names, name)][1] AS date_column
FROM split JOIN headers USING (file_id)
