WITH points AS (
    SELECT zone_id, d.brightness, d.frp,
           pow(d.latitude - z.latitude, 2) + pow(d.longitude - z.longitude, 2)
               + pow(d.brightness - z.brightness, 2) + pow(d.frp - z.frp, 2) AS sq_distance
    FROM {{latest_deliveries}} AS d, zone_centres AS z
    WHERE sq_distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY sq_distance, zone_id) = 1
)
SELECT zone_id, count(p.frp) AS n, count(*) FILTER (p.brightness >= 370) AS n_high, avg(p.frp) AS mean_frp
FROM zone_centres LEFT JOIN points AS p USING (zone_id) GROUP BY zone_id
