SELECT month_start, strftime(month_start, '%b/%Y') AS label, n,
       row_number() OVER (ORDER BY n DESC, month_start) = 1 AS is_peak
FROM (
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS n
    FROM {{featured}} WHERE day IS NOT NULL GROUP BY ALL
)
