WITH readings AS (SELECT brightness AS value FROM {{featured}} WHERE brightness IS NOT NULL),
extent AS (
    SELECT min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM readings HAVING low < high
), curve AS (
    SELECT i::INT AS i, x, bandwidth,
           avg(exp(-0.5 * pow((x - value) / bandwidth, 2))) / (bandwidth * sqrt(2 * pi())) AS height
    FROM (SELECT *, low + i * (high - low) / 299 AS x FROM extent, range(300) AS t(i)), readings
    GROUP BY i, x, bandwidth
)
SELECT i, x, if(height < 1e-12, 0, height) AS density, bandwidth FROM curve
