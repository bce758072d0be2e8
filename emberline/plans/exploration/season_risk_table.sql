SELECT estacao, nivel_risco, count(detection_id) AS n,
       100 * n / greatest(sum(n) OVER (PARTITION BY estacao), 1) AS pct_of_season,
       avg(frp) AS mean_frp,
       n > 0 AND row_number() OVER (PARTITION BY nivel_risco ORDER BY n DESC, s.position) = 1 AS is_peak
FROM {{seasons}} AS s CROSS JOIN {{levels}} AS l LEFT JOIN {{featured}} USING (estacao, nivel_risco)
GROUP BY estacao, nivel_risco, s.position
