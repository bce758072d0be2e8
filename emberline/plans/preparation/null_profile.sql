SELECT column_name, count(*) FILTER (missing) AS n_null, 100 * n_null / count(*) AS pct_null
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM (SELECT DISTINCT * FROM detections))
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
GROUP BY column_name HAVING n_null > 0
