WITH records AS (
    SELECT DISTINCT detection_id, acq_date, brightness, true AS archived FROM detections
    UNION ALL
    SELECT detection_id, acq_date, brightness, false FROM {{latest_deliveries}}
)
SELECT date_trunc('month', try_cast(acq_date AS DATE))::DATE AS month_start,
       CASE WHEN brightness >= 370 THEN 'Alto' WHEN brightness >= 340 THEN 'Médio' ELSE 'Baixo' END AS nivel_risco,
       count(*) FILTER (archived) AS n_before,
       count(*) FILTER (archived AND in_feed) AS n_removed,
       count(*) FILTER (NOT archived) AS n_added,
       count(*) FILTER (NOT archived OR NOT in_feed) AS n_after
FROM (SELECT *, detection_id IN (SELECT detection_id FROM detection_feed) AS in_feed FROM records)
WHERE regexp_full_match(acq_date, '\d{4}-\d{2}-\d{2}') AND month_start IS NOT NULL
GROUP BY ALL
