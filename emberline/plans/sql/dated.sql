-- Every listed row with its parsed date as `day`.
SELECT *, CASE WHEN regexp_full_match(acq_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(acq_date AS DATE) END AS day
FROM detections
