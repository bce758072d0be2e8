WITH runs AS (
    SELECT floor(latitude)::BIGINT AS cell_lat, floor(longitude)::BIGINT AS cell_lon, count(*) AS n,
           first_month::INT AS start_mes, count(*) FILTER ((mes - first_month + 12) % 12 < 3) AS n_window
    FROM {{featured}}, range(1, 13) AS t(first_month)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * n_window / n AS pct_window FROM runs
QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY n_window DESC, start_mes) = 1
