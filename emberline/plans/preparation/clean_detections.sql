WITH source AS (SELECT DISTINCT *, true AS learn FROM detections)
SELECT * EXCLUDE (learn) FROM {{filled}}
