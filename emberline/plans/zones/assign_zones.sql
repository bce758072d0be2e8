SELECT detection_id, zone_id, sq_distance FROM {{assigned}}
