WITH latest AS {{latest_deliveries}},
repeated AS (SELECT * EXCLUDE (delivery_id, received_at) FROM latest INTERSECT SELECT * FROM detections)
SELECT DISTINCT *, NULL::BIGINT AS delivery_id, 'unchanged' AS outcome
FROM detections WHERE detection_id NOT IN (SELECT detection_id FROM latest)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at),
       CASE WHEN detection_id IN (SELECT detection_id FROM repeated) THEN 'unchanged'
            WHEN detection_id IN (SELECT detection_id FROM detections) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM latest
