SELECT row_number() OVER (ORDER BY detection_id) - 1 AS position, detection_id, brightness
FROM {{featured}} WHERE brightness IS NOT NULL QUALIFY position % 50 = 0
