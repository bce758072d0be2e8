WITH cells AS (
    SELECT date_trunc('month', day)::DATE AS month_start,
           floor(2 * latitude)::BIGINT AS cell_lat, floor(2 * longitude)::BIGINT AS cell_lon,
           count(*) AS n, count(*) FILTER (brightness >= 370) AS n_high
    FROM {{featured}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT c.month_start,
       row_number() OVER (PARTITION BY c.month_start ORDER BY c.n_high DESC, c.n DESC, c.cell_lat, c.cell_lon)::INT
           AS position,
       c.cell_lat, c.cell_lon, c.n, c.n_high, coalesce(b.n_high, 0) AS n_high_before
FROM cells c LEFT JOIN cells b
    ON b.cell_lat = c.cell_lat AND b.cell_lon = c.cell_lon AND b.month_start = c.month_start - INTERVAL 1 MONTH
WHERE c.n_high > 0 QUALIFY position <= 10
