SELECT detection_id, day AS acq_date, mes, year(day)::INT AS ano, dia_semana,
       CASE WHEN day IS NOT NULL THEN estacao END AS estacao,
       CASE WHEN hora BETWEEN 0 AND 23 THEN hora END AS hora,
       CASE WHEN hora BETWEEN 0 AND 23 THEN periodo_dia END AS periodo_dia,
       CASE WHEN brightness IS NOT NULL THEN nivel_risco END AS nivel_risco
FROM {{featured}}
