SELECT area_id, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(6 * back) AS window_start,
       count(*) AS n_deliveries, count(*) FILTER (brightness >= 370) AS n_high, max(frp) AS max_frp
FROM {{timed_deliveries}}
JOIN watch_areas ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
CROSS JOIN range(4) AS t(back)
GROUP BY ALL
