WITH source AS (SELECT DISTINCT * FROM detections),
numbers AS (
    SELECT column_name, value::DOUBLE AS value FROM source UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        latitude, longitude, brightness, scan, track, acq_time, confidence, bright_t31, frp))
), texts AS (
    SELECT column_name, value, count(value) AS n
    FROM source UNPIVOT INCLUDE NULLS (value FOR column_name IN (acq_date, satellite, daynight)) GROUP BY ALL
), learned AS (
    SELECT column_name, median(value) AS fill_number, NULL AS fill_text,
           min(value) AS min_value, max(value) AS max_value
    FROM numbers GROUP BY column_name
    UNION ALL
    SELECT column_name, NULL, first(value ORDER BY n DESC, value), NULL, NULL FROM texts GROUP BY column_name
)
SELECT column_name, if(column_type = 'VARCHAR', 'text', 'numeric') AS kind,
       fill_number, fill_text, min_value, max_value
FROM (DESCRIBE detections) LEFT JOIN learned USING (column_name) WHERE column_name <> 'detection_id'
