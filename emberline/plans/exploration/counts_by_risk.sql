SELECT nivel_risco, position, count(detection_id) AS n, 100 * n / greatest(sum(n) OVER (), 1) AS pct
FROM {{levels}} LEFT JOIN {{featured}} USING (nivel_risco) GROUP BY nivel_risco, position
