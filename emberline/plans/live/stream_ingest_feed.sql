SELECT delivery_id, detection_id, received_at, acquired_at,
       CASE WHEN acquired_at IS NULL THEN 'bad_time'
            WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_position'
            WHEN received_at > acquired_at + INTERVAL 24 HOUR THEN 'late' ELSE 'ok' END AS status
FROM {{timed_deliveries}}
