SELECT file_id, line_no,
       numbers[list_position(names, 'latitude')] AS latitude,
       numbers[list_position(names, 'longitude')] AS longitude,
       numbers[list_position(names, 'brightness')] AS brightness,
       numbers[list_position(names, 'scan')] AS scan,
       numbers[list_position(names, 'track')] AS track,
       texts[list_position(names, date_column)] AS acq_date,
       numbers[list_position(names, 'acq_time')] AS acq_time,
       texts[list_position(names, 'satellite')] AS satellite,
       numbers[list_position(names, 'confidence')] AS confidence,
       numbers[list_position(names, 'bright_t31')] AS bright_t31,
       numbers[list_position(names, 'frp')] AS frp,
       texts[list_position(names, 'daynight')] AS daynight
FROM {{export_fields}} WHERE status = 'record'
