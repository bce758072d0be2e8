-- The distinct deliveries with their time of acquisition, if it is valid.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(acq_date, '\d{4}-\d{2}-\d{2}')
                 AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60
            THEN try_cast(acq_date AS DATE) + to_hours(acq_time // 100) + to_minutes(acq_time % 100)
       END AS acquired_at
FROM detection_feed
