SELECT n_before, n_after, n_before - n_after AS n_removed
FROM (SELECT count(*) AS n_before FROM detections),
     (SELECT count(*) AS n_after FROM (SELECT DISTINCT * FROM detections))
