SELECT detection_id, * EXCLUDE (detection_id)
FROM {{latest_deliveries}} JOIN (
    SELECT detection_id, count(DISTINCT delivery_id) AS n_deliveries, min(received_at) AS first_received_at
    FROM detection_feed GROUP BY detection_id
) USING (detection_id)
