SELECT estacao, position, count(detection_id) AS n,
       n > 0 AND row_number() OVER (ORDER BY n DESC, position) = 1 AS is_peak
FROM {{seasons}} LEFT JOIN {{featured}} USING (estacao) GROUP BY estacao, position
