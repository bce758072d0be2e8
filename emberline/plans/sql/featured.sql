-- The distinct detections with their features. Nothing is filled.
SELECT *,
       month(day)::INT AS mes,
       (isodow(day) - 1)::INT AS dia_semana,
       CASE WHEN mes IN (12, 1, 2) THEN 'Verão' WHEN mes IN (3, 4, 5) THEN 'Outono'
            WHEN mes IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
       floor(acq_time / 100)::INT AS hora,
       CASE WHEN hora BETWEEN 6 AND 11 THEN 'Manhã' WHEN hora BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN hora BETWEEN 18 AND 23 THEN 'Noite' ELSE 'Madrugada' END AS periodo_dia,
       CASE WHEN brightness >= 370 THEN 'Alto' WHEN brightness >= 340 THEN 'Médio' ELSE 'Baixo' END AS nivel_risco
FROM (SELECT DISTINCT * FROM {{dated}})
