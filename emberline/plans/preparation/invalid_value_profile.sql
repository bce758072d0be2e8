SELECT problem, n, 100 * n / greatest(total, 1) AS pct
FROM (
    SELECT count(*) AS total,
           count(acq_date) - count(day) AS bad_date,
           count(*) FILTER (hora NOT BETWEEN 0 AND 23 OR acq_time - 100 * hora >= 60) AS bad_time,
           count(latitude + longitude) FILTER (latitude NOT BETWEEN -35 AND 6 OR longitude NOT BETWEEN -75 AND -28)
               AS off_the_map,
           count(*) FILTER (frp <= 0) AS no_power,
           count(*) FILTER (confidence < 0 OR confidence > 100) AS bad_confidence
    FROM {{featured}}
) UNPIVOT (n FOR problem IN (bad_date, bad_time, off_the_map, no_power, bad_confidence))
