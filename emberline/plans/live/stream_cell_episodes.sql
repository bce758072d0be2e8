WITH placed AS (
    SELECT floor(16 * latitude)::BIGINT AS cell_lat, floor(16 * longitude)::BIGINT AS cell_lon, acquired_at, brightness
    FROM {{timed_deliveries}} WHERE acquired_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), gaps AS (
    SELECT *, acquired_at > lag(acquired_at) OVER (PARTITION BY cell_lat, cell_lon ORDER BY acquired_at)
                            + INTERVAL 24 HOUR AS starts
    FROM placed
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cell_lat, cell_lon ORDER BY acquired_at) AS episode
    FROM gaps
)
SELECT cell_lat, cell_lon, min(acquired_at) AS first_seen, max(acquired_at) AS last_seen,
       count(*) AS n_deliveries, max(brightness) AS max_brightness
FROM numbered GROUP BY cell_lat, cell_lon, episode
