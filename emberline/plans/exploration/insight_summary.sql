WITH prepared AS {{prepare_detections}},
top_month AS (
    SELECT mes, count(*) AS n FROM prepared WHERE mes IS NOT NULL GROUP BY mes ORDER BY n DESC, mes LIMIT 1
), top_season AS (
    SELECT estacao, count(*) AS n FROM prepared JOIN {{seasons}} USING (estacao)
    GROUP BY estacao, position ORDER BY n DESC, position LIMIT 1
)
SELECT count(*) AS total,
       coalesce(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
                 'Outubro', 'Novembro', 'Dezembro'][(SELECT mes FROM top_month)], 'N/A') AS peak_month,
       coalesce((SELECT n FROM top_month), 0) AS peak_month_n,
       coalesce((SELECT estacao FROM top_season), 'N/A') AS peak_season,
       coalesce((SELECT n FROM top_season), 0) AS peak_season_n,
       count(*) FILTER (brightness >= 370) AS n_high,
       100 * n_high / greatest(total, 1) AS pct_high
FROM prepared
