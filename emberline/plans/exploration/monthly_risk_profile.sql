SELECT mes, estacao, count(*) AS n, count(*) FILTER (brightness >= 370) AS n_high, 100 * n_high / n AS pct_high,
       row_number() OVER (ORDER BY n DESC, mes) = 1 AS is_peak
FROM {{featured}} WHERE day IS NOT NULL GROUP BY mes, estacao
