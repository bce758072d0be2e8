WITH source AS (
    SELECT DISTINCT *, true AS learn FROM detections
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, received_at), false AS learn FROM {{latest_deliveries}}
)
SELECT * EXCLUDE (learn) FROM {{prepared}} WHERE NOT learn
