SELECT zone_id,
       coalesce(['Alta Intensidade', 'Intensidade Moderada', 'Baixa Intensidade']
                    [row_number() OVER (ORDER BY avg(frp) DESC, zone_id)], 'Cluster ' || zone_id) AS name,
       count(*) AS n, 100 * n / sum(n) OVER () AS pct, avg(frp) AS mean_frp,
       sum(sq_distance) AS inertia, sum(inertia) OVER () AS total_inertia
FROM {{assigned}} GROUP BY zone_id
