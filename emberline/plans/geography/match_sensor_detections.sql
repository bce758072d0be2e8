WITH sensor AS (
    SELECT DISTINCT detection_id, latitude, longitude,
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND abs(latitude) <= 90 AND abs(longitude) <= 180
             THEN try_cast(left(datetime, 10) AS DATE) END AS day
    FROM power_detections
), pairs AS (
    SELECT s.detection_id, a.detection_id AS archive_id, a.nivel_risco,
        2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - s.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(a.longitude - s.longitude) / 2), 2)
        ))) AS distance_km
    FROM sensor s JOIN {{featured}} a USING (day) WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
), tied AS (
    SELECT * FROM pairs WHERE distance_km <= 5
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY detection_id) + 1e-6
)
SELECT detection_id,
    CASE WHEN day IS NULL THEN 'unusable' WHEN archive_id IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
    archive_id, distance_km, nivel_risco
FROM sensor LEFT JOIN tied USING (detection_id)
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY archive_id) = 1
