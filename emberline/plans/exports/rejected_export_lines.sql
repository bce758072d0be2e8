SELECT file_id, line_no, status AS reason, line_text
FROM {{export_fields}} WHERE status IN ('bad_quoting', 'too_many_fields')
