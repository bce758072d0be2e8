SELECT * REPLACE (nullif(datetime, '') AS datetime, nullif(satellite, '') AS satellite,
                  nullif(daynight, '') AS daynight, nullif(remarks, '') AS remarks)
FROM power_detections
