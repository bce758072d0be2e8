WITH readings AS (SELECT nivel_risco, frp FROM {{featured}} WHERE brightness IS NOT NULL AND frp IS NOT NULL),
cuts AS (SELECT round(quantile_cont(frp, 0.33), 9) AS q33, round(quantile_cont(frp, 0.66), 9) AS q66 FROM readings)
SELECT b.nivel_risco AS brightness_level, f.nivel_risco AS frp_level, count(frp) AS n,
       100 * n / greatest(sum(n) OVER (PARTITION BY b.nivel_risco), 1) AS pct, q33, q66
FROM {{levels}} AS b CROSS JOIN {{levels}} AS f CROSS JOIN cuts
LEFT JOIN readings r ON r.nivel_risco = b.nivel_risco
    AND f.nivel_risco = CASE WHEN frp >= q66 THEN 'Alto' WHEN frp >= q33 THEN 'Médio' ELSE 'Baixo' END
GROUP BY b.nivel_risco, f.nivel_risco, q33, q66
