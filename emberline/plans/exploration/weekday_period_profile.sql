SELECT dia_semana, periodo_dia, count(*) AS n, count(*) FILTER (brightness >= 370) AS n_high,
       median(frp) AS median_frp
FROM {{featured}} WHERE day IS NOT NULL GROUP BY CUBE (dia_semana, periodo_dia) HAVING n > 0
