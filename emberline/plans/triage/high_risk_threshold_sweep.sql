WITH findings AS (
    SELECT detection_id, confirmed_level = 'Alto' AS positive FROM triage_calls
    WHERE confirmed_level IN ('Baixo', 'Médio', 'Alto')
    QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY called_at DESC, call_id DESC) = 1
), visited AS (
    SELECT brightness, positive FROM {{featured}} JOIN findings USING (detection_id) WHERE brightness IS NOT NULL
)
SELECT threshold,
       count(*) FILTER (brightness >= threshold AND positive) AS tp,
       count(*) FILTER (brightness >= threshold AND NOT positive) AS fp,
       count(*) FILTER (brightness < threshold AND positive) AS fn,
       tp / (tp + fp) AS precision, tp / greatest(tp + fn, 1) AS recall,
       if(tp = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM (SELECT DISTINCT brightness AS threshold FROM visited), visited GROUP BY threshold
