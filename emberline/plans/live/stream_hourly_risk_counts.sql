SELECT date_trunc('hour', acquired_at) AS hour_start,
       CASE WHEN brightness >= 370 THEN 'Alto' WHEN brightness >= 340 THEN 'Médio' ELSE 'Baixo' END AS nivel_risco,
       count(*) AS n_deliveries, count(DISTINCT detection_id) AS n_detections, max(frp) AS max_frp
FROM {{timed_deliveries}} WHERE acquired_at IS NOT NULL GROUP BY ALL
