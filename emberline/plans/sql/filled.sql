-- The rows of `source` with nulls filled from those of its rows that have `learn` set.
SELECT detection_id, learn,
       coalesce(latitude, (SELECT median(latitude::DOUBLE) FROM source WHERE learn)) AS latitude,
       coalesce(longitude, (SELECT median(longitude::DOUBLE) FROM source WHERE learn)) AS longitude,
       coalesce(brightness, (SELECT median(brightness::DOUBLE) FROM source WHERE learn)) AS brightness,
       coalesce(scan, (SELECT median(scan::DOUBLE) FROM source WHERE learn)) AS scan,
       coalesce(track, (SELECT median(track::DOUBLE) FROM source WHERE learn)) AS track,
       coalesce(acq_date, (SELECT acq_date FROM source WHERE learn AND acq_date IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS acq_date,
       coalesce(acq_time, (SELECT median(acq_time::DOUBLE) FROM source WHERE learn)) AS acq_time,
       coalesce(satellite, (SELECT satellite FROM source WHERE learn AND satellite IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS satellite,
       coalesce(confidence, (SELECT median(confidence::DOUBLE) FROM source WHERE learn)) AS confidence,
       coalesce(bright_t31, (SELECT median(bright_t31::DOUBLE) FROM source WHERE learn)) AS bright_t31,
       coalesce(frp, (SELECT median(frp::DOUBLE) FROM source WHERE learn)) AS frp,
       coalesce(daynight, (SELECT daynight FROM source WHERE learn AND daynight IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS daynight
FROM source
