SELECT area_id, zone_id, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY area_id) AS pct,
       row_number() OVER (PARTITION BY area_id ORDER BY n DESC, zone_id) = 1 AS is_dominant
FROM {{assigned}}
JOIN watch_areas ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
GROUP BY area_id, zone_id
