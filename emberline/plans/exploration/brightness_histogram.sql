WITH readings AS (SELECT brightness AS value FROM {{featured}} WHERE brightness IS NOT NULL),
extent AS (
    SELECT count(*) AS total, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, (max(value) + margin - low) / 80 AS width
    FROM readings HAVING total > 0
), bins AS (
    SELECT bin::INT AS bin, low + bin * width AS lo, low + (bin + 1) * width AS hi, total * width AS area
    FROM extent, range(80) AS t(bin)
)
SELECT bin, lo, hi, count(value) AS n, n / area AS density
FROM bins LEFT JOIN readings ON value >= lo - 1e-9 AND (value < hi - 1e-9 OR bin = 79)
GROUP BY bin, lo, hi, area
