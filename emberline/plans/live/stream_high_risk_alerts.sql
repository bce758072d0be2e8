SELECT detection_id, f.delivery_id, f.received_at AS raised_at, f.latitude, f.longitude, f.brightness,
       CASE WHEN latest.brightness >= 370 THEN 'active' ELSE 'withdrawn' END AS status
FROM detection_feed AS f JOIN {{latest_deliveries}} AS latest USING (detection_id)
WHERE f.brightness >= 370
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY f.received_at, f.delivery_id) = 1
