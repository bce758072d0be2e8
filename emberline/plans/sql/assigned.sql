-- The complete detections with their nearest hand-set centre.
SELECT d.*, zone_id,
       pow(d.latitude - z.latitude, 2) + pow(d.longitude - z.longitude, 2)
           + pow(d.brightness - z.brightness, 2) + pow(d.frp - z.frp, 2) AS sq_distance
FROM (SELECT DISTINCT * FROM detections) AS d, zone_centres AS z
WHERE sq_distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY sq_distance, zone_id) = 1
