SELECT (SELECT count(*) FROM detections) AS n_rows, count(*)::INT AS n_columns, list(column_name) AS column_names
FROM (DESCRIBE detections)
