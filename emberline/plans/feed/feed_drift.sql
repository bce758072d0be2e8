WITH sides AS (
    SELECT DISTINCT *, false AS is_feed FROM detections
    UNION ALL BY NAME
    SELECT *, true AS is_feed FROM {{latest_deliveries}}
), cells AS (
    SELECT column_name, value, if(is_feed, NULL, value) AS archive, if(is_feed, value, NULL) AS feed
    FROM sides UNPIVOT (value FOR column_name IN (brightness, frp, bright_t31, confidence, latitude, longitude))
), compared AS (
    SELECT *, feed NOT BETWEEN min(archive) OVER whole AND max(archive) OVER whole AS is_outside,
           abs(count(archive) OVER below / nullif(count(archive) OVER whole, 0)
               - count(feed) OVER below / nullif(count(feed) OVER whole, 0)) AS gap
    FROM cells WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(archive) AS n_archive, count(feed) AS n_feed, avg(archive) AS mean_archive,
       avg(feed) AS mean_feed, sum(is_outside::INT)::BIGINT AS n_outside, max(gap) AS max_gap
FROM unnest(['brightness', 'frp', 'bright_t31', 'confidence', 'latitude', 'longitude']) AS wanted(column_name)
LEFT JOIN compared USING (column_name)
GROUP BY column_name
