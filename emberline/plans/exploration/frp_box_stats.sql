SELECT nivel_risco, position, count(*) AS n, q1, median, q3,
       least(min(frp) FILTER (side IS NULL), q1) AS whisker_lo,
       greatest(max(frp) FILTER (side IS NULL), q3) AS whisker_hi,
       count(side) AS n_outliers
FROM {{fenced}} JOIN {{levels}} USING (nivel_risco) GROUP BY nivel_risco, position, q1, median, q3
