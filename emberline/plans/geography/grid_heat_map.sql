SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_lat,
       floor(longitude * cells_per_degree)::BIGINT AS cell_lon,
       count(*) AS n, count(*) FILTER (brightness >= 370) AS n_high,
       avg(brightness) AS mean_brightness, max(brightness) AS max_brightness, sum(frp) AS total_frp
FROM {{featured}}, unnest([1, 4, 16]) AS zooms(cells_per_degree)
WHERE longitude BETWEEN -75 AND -28 AND latitude BETWEEN -35 AND 6
GROUP BY ALL
