WITH source AS (SELECT DISTINCT * FROM power_detections),
filled AS (
    SELECT detection_id,
           coalesce(latitude, median(latitude) OVER ()) AS latitude,
           coalesce(longitude, median(longitude) OVER ()) AS longitude,
           coalesce(bright_ti4, median(bright_ti4) OVER ()) AS bright_ti4,
           coalesce(track, median(track) OVER ()) AS track,
           coalesce(datetime, (SELECT datetime FROM source WHERE datetime IS NOT NULL
                               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS datetime,
           coalesce(satellite, (SELECT satellite FROM source WHERE satellite IS NOT NULL
                                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS satellite,
           coalesce(confidence, median(confidence::DOUBLE) OVER ()) AS confidence,
           coalesce(frp, median(frp) OVER ()) AS frp,
           coalesce(daynight, (SELECT daynight FROM source WHERE daynight IS NOT NULL
                               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS daynight,
           coalesce(remarks, (SELECT remarks FROM source WHERE remarks IS NOT NULL
                              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS remarks
    FROM source
), parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN try_cast(datetime AS TIMESTAMP) END AS datetime)
    FROM filled
), derived AS (
    SELECT *,
           month(datetime)::INT AS mes, year(datetime)::INT AS ano, (isodow(datetime) - 1)::INT AS dia_semana,
           CASE WHEN mes IN (12, 1, 2) THEN 'Verão' WHEN mes IN (3, 4, 5) THEN 'Outono'
                WHEN mes IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
           CASE WHEN frp >= round(quantile_cont(frp, 0.66) OVER (), 9) THEN 'Alto'
                WHEN frp >= round(quantile_cont(frp, 0.33) OVER (), 9) THEN 'Médio' ELSE 'Baixo' END AS nivel_risco
    FROM parsed
), learned AS (
    SELECT min(COLUMNS('^(frp|confidence|latitude|longitude)$')) AS "min_\1",
           max(COLUMNS('^(frp|confidence|latitude|longitude)$')) AS "max_\1"
    FROM derived
)
SELECT derived.*,
       (dense_rank() OVER (ORDER BY estacao) - 1)::INT AS estacao_enc,
       (dense_rank() OVER (ORDER BY nivel_risco) - 1)::INT AS nivel_risco_enc,
       (dense_rank() OVER (ORDER BY coalesce(daynight, 'nan')) - 1)::INT AS daynight_enc,
       (dense_rank() OVER (ORDER BY coalesce(satellite, 'nan')) - 1)::INT AS satellite_enc,
       (frp - min_frp) / coalesce(nullif(max_frp - min_frp, 0), 1) AS frp_norm,
       (confidence - min_confidence) / coalesce(nullif(max_confidence - min_confidence, 0), 1) AS confidence_norm,
       (latitude - min_latitude) / coalesce(nullif(max_latitude - min_latitude, 0), 1) AS latitude_norm,
       (longitude - min_longitude) / coalesce(nullif(max_longitude - min_longitude, 0), 1) AS longitude_norm
FROM derived, learned
