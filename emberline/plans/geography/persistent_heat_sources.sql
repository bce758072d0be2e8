WITH placed AS (
    SELECT floor(16 * latitude)::BIGINT AS cell_lat, floor(16 * longitude)::BIGINT AS cell_lon, day, mes
    FROM {{featured}} WHERE latitude BETWEEN -35 AND 6 AND longitude BETWEEN -75 AND -28 AND day IS NOT NULL
), cells AS (
    SELECT cell_lat, cell_lon, count(*) AS n, count(DISTINCT day) AS n_days,
           min(day) AS first_date, max(day) AS last_date
    FROM placed GROUP BY ALL
), months AS (
    SELECT cell_lat, cell_lon, start, count_if(mes = start) AS in_month,
           count_if((mes - start + 12) % 12 < 3) AS in_season
    FROM placed, range(1, 13) AS starts (start) GROUP BY ALL
)
SELECT cell_lat, cell_lon, n, n_days, count_if(24 * in_month >= n)::INT AS n_months,
       100 * max(in_season) / n AS pct_peak_season, first_date, last_date
FROM cells JOIN months USING (cell_lat, cell_lon)
GROUP BY cell_lat, cell_lon, n, n_days, first_date, last_date
HAVING n_days >= 24 AND n_months >= 9 AND 100 * max(in_season) <= 40 * n
