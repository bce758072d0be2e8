SELECT file_id,
       count(*) FILTER (status = 'record') AS n_rows,
       count(*) FILTER (status = 'record' AND len(fields) < len(names)) AS n_short,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status IN ('bad_quoting', 'too_many_fields')) AS n_rejected,
       len(names)::INT AS n_columns,
       names AS column_names,
       date_column,
       [name FOR name IN ['brightness', 'frp'] IF list_contains(names, name)][1] AS risk_column,
       [name FOR name IN ['brightness', 'frp', 'bright_t31', 'confidence', 'scan', 'track']
        IF list_contains(names, name)] AS features
FROM {{export_fields}} GROUP BY file_id, names, date_column
