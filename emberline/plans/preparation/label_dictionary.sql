WITH counted AS (
    SELECT column_name, coalesce(category, 'nan') AS value, count(*) AS n
    FROM {{prepare_detections}}
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (estacao, periodo_dia, nivel_risco, daynight, satellite))
    GROUP BY ALL
)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code, n
FROM counted
