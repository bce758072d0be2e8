-- The rows of `source` prepared with the values learned from those of its rows that have `learn` set.
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(acq_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(acq_date AS DATE) END AS acq_date)
    FROM {{filled}}
), derived AS (
    SELECT *,
           month(acq_date)::INT AS mes, year(acq_date)::INT AS ano, (isodow(acq_date) - 1)::INT AS dia_semana,
           CASE WHEN mes IN (12, 1, 2) THEN 'Verão' WHEN mes IN (3, 4, 5) THEN 'Outono'
                WHEN mes IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
           floor(acq_time / 100)::INT AS hora,
           CASE WHEN hora BETWEEN 6 AND 11 THEN 'Manhã' WHEN hora BETWEEN 12 AND 17 THEN 'Tarde'
                WHEN hora BETWEEN 18 AND 23 THEN 'Noite' ELSE 'Madrugada' END AS periodo_dia,
           CASE WHEN brightness >= 370 THEN 'Alto' WHEN brightness >= 340 THEN 'Médio'
                ELSE 'Baixo' END AS nivel_risco
    FROM parsed
), learned AS (
    SELECT list_sort(list(DISTINCT estacao)) AS seasons,
           list_sort(list(DISTINCT periodo_dia)) AS periods,
           list_sort(list(DISTINCT nivel_risco)) AS levels,
           list_sort(list(DISTINCT coalesce(daynight, 'nan'))) AS daynights,
           list_sort(list(DISTINCT coalesce(satellite, 'nan'))) AS satellites,
           min(COLUMNS('^(brightness|frp|bright_t31|confidence|latitude|longitude)$')) AS "min_\1",
           max(COLUMNS('^(brightness|frp|bright_t31|confidence|latitude|longitude)$')) AS "max_\1"
    FROM derived WHERE learn
)
SELECT derived.*,
       list_position(seasons, estacao) - 1 AS estacao_enc,
       list_position(periods, periodo_dia) - 1 AS periodo_dia_enc,
       list_position(levels, nivel_risco) - 1 AS nivel_risco_enc,
       list_position(daynights, coalesce(daynight, 'nan')) - 1 AS daynight_enc,
       list_position(satellites, coalesce(satellite, 'nan')) - 1 AS satellite_enc,
       (brightness - min_brightness) / coalesce(nullif(max_brightness - min_brightness, 0), 1) AS brightness_norm,
       (frp - min_frp) / coalesce(nullif(max_frp - min_frp, 0), 1) AS frp_norm,
       (bright_t31 - min_bright_t31) / coalesce(nullif(max_bright_t31 - min_bright_t31, 0), 1) AS bright_t31_norm,
       (confidence - min_confidence) / coalesce(nullif(max_confidence - min_confidence, 0), 1) AS confidence_norm,
       (latitude - min_latitude) / coalesce(nullif(max_latitude - min_latitude, 0), 1) AS latitude_norm,
       (longitude - min_longitude) / coalesce(nullif(max_longitude - min_longitude, 0), 1) AS longitude_norm
FROM derived, learned
