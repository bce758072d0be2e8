SELECT *, (dense_rank() OVER (ORDER BY nivel_risco) - 1)::INT AS label
FROM (
    SELECT detection_id, brightness, frp, bright_t31, confidence, scan, track, mes, hora,
           estacao_enc, periodo_dia_enc, daynight_enc, nivel_risco
    FROM {{prepare_detections}}
)
WHERE COLUMNS(*) IS NOT NULL
