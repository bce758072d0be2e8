SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM unnest(['brightness', 'frp', 'confidence', 'bright_t31']) AS wanted(column_name)
LEFT JOIN (
    SELECT column_name, value::DOUBLE AS value
    FROM {{featured}} UNPIVOT (value FOR column_name IN (brightness, frp, confidence, bright_t31))
) USING (column_name)
GROUP BY column_name
