WITH months AS (
    SELECT area_id, date_trunc('month', day)::DATE AS month_start, area_name, count(*) AS n,
           count(*) FILTER (nivel_risco = 'Baixo') AS n_low, count(*) FILTER (nivel_risco = 'Médio') AS n_medium,
           count(*) FILTER (nivel_risco = 'Alto') AS n_high, sum(frp) AS total_frp
    FROM {{featured}}
    JOIN watch_areas ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(b.n, 0) AS n_year_before
FROM months m LEFT JOIN months b ON b.area_id = m.area_id AND b.month_start = m.month_start - INTERVAL 1 YEAR
