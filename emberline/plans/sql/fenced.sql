-- Detections with a power, the quartiles and fences of their risk level, and the side they are out on.
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN frp < lower_fence - 1e-9 THEN 'low' WHEN frp > upper_fence + 1e-9 THEN 'high' END AS side
FROM (
    SELECT detection_id, nivel_risco, frp, quantile_cont(frp, 0.25) OVER level AS q1,
           median(frp) OVER level AS median, quantile_cont(frp, 0.75) OVER level AS q3
    FROM {{featured}} WHERE frp IS NOT NULL WINDOW level AS (PARTITION BY nivel_risco)
)
