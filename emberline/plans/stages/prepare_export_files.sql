WITH source AS (
    SELECT DISTINCT 0 AS detection_id, * EXCLUDE (file_id, line_no), true AS learn FROM {{read_export_files}}
)
SELECT * EXCLUDE (detection_id, learn) FROM {{prepared}}
