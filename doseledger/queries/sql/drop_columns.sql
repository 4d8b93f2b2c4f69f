SELECT iso, subject_code, COLUMNS('^y(201[1-9]|202[0-9])$'), estimates_start_after FROM macro_export
