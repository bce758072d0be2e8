WITH names AS (
    SELECT * FROM (VALUES (1, 'brightness'), (2, 'frp'), (3, 'bright_t31'), (4, 'confidence'), (5, 'scan'),
                          (6, 'track')) AS t(i, name)
), readings AS (SELECT [brightness, frp, bright_t31, confidence, scan, track] AS v FROM {{featured}})
SELECT a.name AS col_a, b.name AS col_b, count(v) AS n,
       CASE WHEN count(DISTINCT v[a.i]) > 1 AND count(DISTINCT v[b.i]) > 1 THEN corr(v[a.i], v[b.i]) END AS r
FROM names a JOIN names b ON a.i > b.i LEFT JOIN readings ON v[a.i] + v[b.i] IS NOT NULL
GROUP BY a.name, b.name
